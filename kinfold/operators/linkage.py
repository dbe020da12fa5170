"""Record linkage: aliases, name candidates, document matches, citation coverage and fact checks.

Name matching is blocked on (tree, surname, first forename token): every
accepted pair has equal first tokens, so one equi-join finds all candidates and
a residual filter keeps the exact rule; no all-pairs comparison is made.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinfold.functions.columns import norm_text, year_prefix

SUFFIX_PATTERN = r"\s*[\(\[]?\b(jr|sr|jnr|snr)\b\.?[\)\]]?\s*$"

BIRTH_GROUP = ["BirthCertificate", "BaptismRegister", "BirthIndex"]
DEATH_GROUP = ["DeathCertificate", "BurialRegister", "DeathIndex"]
MARRIAGE_GROUP = ["MarriageCertificate", "MarriageIndex", "MarriageRegister"]
INDEX_CATEGORIES = ["BirthIndex", "MarriageIndex", "DeathIndex"]

# Ordered rules from words in a source title to a document category (first match wins).
TITLE_RULES = [
    (r"census|household register|population register", "Census"),
    (r"birth index|births index", "BirthIndex"),
    (r"death index|deaths index", "DeathIndex"),
    (r"marriage index|marriages index", "MarriageIndex"),
    (r"baptism|christening", "BaptismRegister"),
    (r"burial", "BurialRegister"),
    (r"marriage register|marriages register|banns", "MarriageRegister"),
    (r"entry at birth|birth certificate|births", "BirthCertificate"),
    (r"entry at death|entry of death|death certificate|deaths", "DeathCertificate"),
    (r"entry of marriage|marriage certificate|marriages", "MarriageCertificate"),
    (r"military|service papers|service record|regiment|army|navy|war ", "MilitaryRecord"),
    (r"newspaper|gazette|herald|times|advertiser|observer", "NewspaperClipping"),
    (r"probate|will", "Probate"),
    (r"passenger|immigration|emigration", "PassengerList"),
    (r"electoral|voter", "ElectoralRegister"),
    (r"criminal|prison|court", "CriminalRecord"),
    (r"directory", "Directory"),
    (r"poor law|workhouse", "PoorLawRecord"),
    (r"monumental|gravestone|headstone", "MonumentalInscription"),
    (r"public trees|member trees|family tree|dna match", "OTHER_NO_FILE"),
]


def title_category(title: Column) -> Column:
    t = F.lower(F.coalesce(title, F.lit("")))
    out = F.lit("OTHER")
    for pattern, cat in reversed(TITLE_RULES):
        out = F.when(t.rlike(rf"\b(?:{pattern.strip()})\b"), F.lit(cat)).otherwise(out)
    return out


def _name_key(c: Column) -> Column:
    """A forename lower-cased and trimmed, with a trailing Jr / Sr / Jnr / Snr (optionally bracketed) removed."""
    return F.trim(F.regexp_replace(F.lower(F.trim(c)), SUFFIX_PATTERN, ""))


def _first_token(c: Column) -> Column:
    return F.get(F.split(c, r"\s+"), 0)


def person_aliases(fams: DataFrame, kids: DataFrame, life: DataFrame) -> DataFrame:
    """Married names for wives and the father's surname for children, when they differ."""
    sn = life.select("tree_id", "person_id", "surname")
    h = sn.select("tree_id", F.col("person_id").alias("husband_id"), F.col("surname").alias("_hs"))
    married = (
        fams.where(F.col("relationship_type").isNull() & F.col("wife_id").isNotNull())
        .join(h, ["tree_id", "husband_id"])
        .join(sn.select("tree_id", F.col("person_id").alias("wife_id"), F.col("surname").alias("_os")),
              ["tree_id", "wife_id"])
        .select("tree_id", F.col("wife_id").alias("person_id"), "_hs", "_os", "family_id",
                F.lit("MARRIED_NAME").alias("alias_type"))
    )
    father = (
        kids.where(F.col("father_relation") == "biological")
        .join(fams.select("tree_id", "family_id", "husband_id"), ["tree_id", "family_id"])
        .join(h, ["tree_id", "husband_id"])
        .join(sn.select("tree_id", F.col("person_id").alias("child_id"), F.col("surname").alias("_os")),
              ["tree_id", "child_id"])
        .select("tree_id", F.col("child_id").alias("person_id"), "_hs", "_os", "family_id",
                F.lit("FATHER_SURNAME").alias("alias_type"))
    )
    x = married.unionByName(father).where(
        F.col("_hs").isNotNull() & F.col("_os").isNotNull() & (norm_text("_hs") != norm_text("_os"))
    )
    g = x.groupBy("tree_id", "person_id", F.col("_hs").alias("alias"), "alias_type").agg(
        F.min("family_id").alias("_fam")
    )
    note = F.when(F.col("alias_type") == "MARRIED_NAME", F.concat(F.lit("married name via "), F.col("_fam"))).otherwise(
        F.concat(F.lit("father's surname via "), F.col("_fam"))
    )
    return g.select("tree_id", "person_id", "alias", "alias_type", note.alias("note"))


def _people_keys(life: DataFrame, aliases: DataFrame) -> DataFrame:
    """(tree, person, surname key, forename key, via_alias, birth and death year) for direct surnames and aliases."""
    person = ["tree_id", "person_id", _name_key(F.col("given_name")).alias("_fk"), "birth_year", "death_year"]
    direct = life.select(*person, norm_text("surname").alias("_sk"), F.lit(False).alias("via_alias"))
    alias = aliases.join(life.select(*person), ["tree_id", "person_id"]).select(
        "tree_id", "person_id", "_fk", "birth_year", "death_year", norm_text("alias").alias("_sk"), F.lit(True).alias("via_alias"))
    return direct.unionByName(alias).where(F.col("_sk").isNotNull() & (F.col("_sk") != ""))


def _documents(trans: DataFrame) -> DataFrame:
    return trans.select("file_id", "tree_id", "surname", "forename", "year", "doc_type").dropDuplicates(["file_id"])


NAME_BLOCK = ["tree_id", "_sk", "_tok"]


def _subjects(trans: DataFrame) -> DataFrame:
    """One row per document with the keys of the name it is about."""
    return _documents(trans).select(
        "file_id", "tree_id", "year", "doc_type", norm_text("surname").alias("_sk"), _name_key(F.col("forename")).alias("_dfk")
    ).withColumn("_tok", _first_token(F.col("_dfk")))


def _namesakes(subjects: DataFrame, life: DataFrame, aliases: DataFrame) -> DataFrame:
    """People who share surname and first forename with a subject, once for each surname they go by."""
    people = _people_keys(life, aliases).where(F.col("_fk").isNotNull() & (F.col("_fk") != "")).withColumn(
        "_tok", _first_token(F.col("_fk")))
    return people.join(subjects.select(*NAME_BLOCK).distinct(), NAME_BLOCK, "left_semi").groupBy(
        *NAME_BLOCK, "person_id", "_fk", "birth_year", "death_year").agg(F.bool_and("via_alias").alias("via_alias"))


def _pairs(subjects: DataFrame, namesakes: DataFrame) -> DataFrame:
    """Documents beside the people whose name fits.

    Forenames fit if they are equal or one is the first token of the other; first tokens are equal by the join.
    A common name in a large tree gives many pairs, so callers add them up per document or return them as they
    come, and never shuffle them.  Names are dealt to all cores, since small tables can hold many pairs.
    """
    cores = subjects.sparkSession.sparkContext.defaultParallelism
    pairs = subjects.repartition(cores, *NAME_BLOCK).join(namesakes.repartition(cores, *NAME_BLOCK), NAME_BLOCK)
    return pairs.where((F.col("_dfk") == F.col("_fk")) | F.col("_tok").isin(F.col("_dfk"), F.col("_fk")))


def match_candidates(trans: DataFrame, life: DataFrame, aliases: DataFrame) -> DataFrame:
    subjects = _subjects(trans)
    namesakes = _namesakes(subjects, life, aliases)
    counts = _pairs(subjects, namesakes).groupBy("file_id").agg(F.count(F.lit(1)).alias("candidate_count"))
    return _pairs(subjects.join(counts, "file_id"), namesakes).select(
        "tree_id", "file_id", "person_id", "via_alias", "candidate_count")


def match_documents(trans: DataFrame, life: DataFrame, aliases: DataFrame, prox: DataFrame,
                    timeline: DataFrame, overrides: DataFrame) -> DataFrame:
    """Link each transcribed document to at most one person, with confidence and method.

    What ranks a person is joined to the people first; each document then keeps only its best candidate and their
    number while it meets them.
    """
    ovr = overrides.select("file_id", "tree_id", "person_id").dropDuplicates(["file_id"])
    manual = ovr.select("tree_id", "file_id", "person_id", F.lit("HIGH").alias("confidence"),
                        F.lit("MANUAL").alias("method"))
    subjects = _subjects(trans).join(ovr.select("file_id"), "file_id", "left_anti")
    marriages = timeline.where((F.col("type") == "MARR") & F.col("year_parsed").isNotNull()).groupBy(
        "tree_id", "person_id").agg(F.collect_set("year_parsed").alias("_my"))
    namesakes = (
        _namesakes(subjects, life, aliases)
        .join(prox.select("tree_id", "person_id", "proximity"), ["tree_id", "person_id"], "left")
        .join(marriages, ["tree_id", "person_id"], "left")
    )
    y, b, d, t = F.col("year"), F.col("birth_year"), F.col("death_year"), F.col("doc_type")
    plausible = (b.isNull() | (y >= b - 2)) & (d.isNull() | (y <= d + 2))
    birth_t = t.isin("BirthCertificate", "Baptism")
    death_t = t.isin("DeathCertificate", "Probate")
    near_marr = F.exists(F.coalesce("_my", F.array().cast("array<int>")), lambda m: F.abs(y - m) <= 2)
    affinity = (
        F.when(birth_t & b.isNotNull() & (F.abs(y - b) <= 2), 0)
        .when(birth_t & b.isNotNull() & (F.abs(y - b) <= 5), 1)
        .when(death_t & d.isNotNull() & (F.abs(y - d) <= 2), 0)
        .when(death_t & d.isNotNull() & (F.abs(y - d) <= 5), 1)
        .when((t == "MarriageCertificate") & near_marr, 0)
        .otherwise(2)
    )
    # The least of these is the best: a plausible candidate if there is any, then by connection, affinity and proximity.
    rank = F.struct(
        (~F.coalesce(plausible, F.lit(True))).alias("implausible"), F.col("proximity").isNull().alias("unconnected"),
        affinity.alias("affinity"), F.coalesce("proximity", F.lit(9999)).alias("prox"), "person_id", "via_alias",
    )
    top = _pairs(subjects, namesakes).groupBy("tree_id", "file_id").agg(
        F.min(rank).alias("_best"), F.count(F.lit(1)).alias("candidate_count")
    ).select("tree_id", "file_id", "candidate_count", "_best.*")
    single, connected = F.col("candidate_count") == 1, ~F.col("unconnected")
    method = F.concat(
        F.lit("EXACT"), F.when(~single, F.lit("_MULTI")).otherwise(F.lit("")),
        F.when(F.col("via_alias"), F.lit("_ALIAS")).otherwise(F.lit("")),
    )
    conf = (
        F.when(single & connected, "HIGH")
        .when(single, "MEDIUM")
        .when(connected & (F.col("prox") == 0) & (F.col("affinity") == 0), "HIGH")
        .when(connected, "MEDIUM")
        .otherwise("LOW")
    )
    auto = top.select("tree_id", "file_id", "person_id", conf.alias("confidence"), method.alias("method"))
    return manual.unionByName(auto)


def match_diagnostics(trans: DataFrame, matches: DataFrame, life: DataFrame, aliases: DataFrame) -> DataFrame:
    """Why each unmatched document found nobody.

    People are counted per surname before documents meet them, and only unmatched documents look for full names,
    so a common surname costs one row per document, not one per document and bearer.
    """
    unmatched = trans.join(matches.select("file_id"), "file_id", "left_anti")
    subjects = _subjects(unmatched)
    bearers = _people_keys(life, aliases).select("tree_id", "_sk", "person_id", "via_alias").distinct().groupBy("tree_id", "_sk").agg(
        F.count_if(~F.col("via_alias")).alias("surname_hits"), F.count_if("via_alias").alias("alias_hits"))
    named = _pairs(subjects, _namesakes(subjects, life, aliases)).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("name_hits"), F.bool_or(~F.col("via_alias")).alias("_direct"))
    hits = subjects.select("file_id", "tree_id", "_sk").join(bearers, ["tree_id", "_sk"], "left").join(named, "file_id", "left").na.fill(
        0, ["surname_hits", "alias_hits", "name_hits"])
    reason = (
        F.when((F.col("surname_hits") == 0) & (F.col("alias_hits") == 0), "SURNAME_NOT_IN_TREE")
        .when(F.col("name_hits") == 0, "FORENAME_NOT_MATCHED")
        .when(F.col("_direct"), "YEAR_FILTER_ELIMINATED")
        .otherwise("YEAR_FILTER_ELIMINATED_ALIAS")
    )
    return hits.select("tree_id", "file_id", "surname_hits", "alias_hits", "name_hits", reason.alias("reason"))


def citation_years(cits: DataFrame, parts: DataFrame, srcs: DataFrame, life: DataFrame) -> DataFrame:
    """Per person and cited source: category, provider id and the year the record refers to."""
    recorded = parts.where(F.col("origin") == "recorded").select("tree_id", "event_id", "person_id").distinct()
    s = srcs.select("tree_id", "source_xref", F.col("title").alias("source_title"))
    x = (
        cits.join(recorded, ["tree_id", "event_id"])
        .join(s, ["tree_id", "source_xref"], "left")
        .withColumn("source_category", title_category(F.col("source_title")))
        .withColumn("provider_id", F.coalesce("apid", "hpid", "wpid"))
    )
    g = x.groupBy("tree_id", "person_id", "source_title", "source_category", "provider_id").agg(
        F.max("date_raw").alias("citation_date"), F.max("text").alias("citation_text"),
        F.max("url").alias("citation_url"), F.count(F.lit(1)).alias("citations"),
    )
    g = g.join(life.select("tree_id", "person_id", "birth_year", "death_year"), ["tree_id", "person_id"], "left")
    cat = F.col("source_category")
    year = F.coalesce(
        year_prefix("citation_date"),
        F.when(cat != "Census", year_prefix("citation_text")),
        F.when(cat == "Census", year_prefix("source_title")),
        F.when(cat.isin(*BIRTH_GROUP), F.col("birth_year")).when(cat.isin(*DEATH_GROUP), F.col("death_year")),
    )
    return g.select(
        "tree_id", "person_id", "source_title", "source_category", "provider_id", year.alias("citation_year"),
        "citation_date", "citation_text", "citation_url", "citations",
    )


def source_coverage(cy: DataFrame, matches: DataFrame, trans: DataFrame, timeline: DataFrame) -> DataFrame:
    """Whether a matched, transcribed document of the same category and year covers each citation.

    A document counts for every type that its pages have.
    """
    docs = (
        matches.select("tree_id", "file_id", "person_id")
        .join(trans.groupBy("file_id", F.col("doc_type_detected").alias("_cat")).agg(
            F.max("year").alias("_dy"), F.bool_or(F.col("text").isNotNull()).alias("_has_text")), "file_id")
    )
    marriages = timeline.where((F.col("type") == "MARR") & F.col("year_parsed").isNotNull()).groupBy(
        "tree_id", "person_id").agg(F.collect_set("year_parsed").alias("_my"))
    docs = docs.withColumnRenamed("_cat", "source_category")
    j = cy.join(docs, ["tree_id", "person_id", "source_category"], "left")
    j = j.join(marriages, ["tree_id", "person_id"], "left")
    cat, cyr, dy = F.col("source_category"), F.col("citation_year"), F.col("_dy")
    year_ok = (
        F.when(cat == "Census", dy == cyr)
        .when(cat.isin(*BIRTH_GROUP) | cat.isin(*DEATH_GROUP), F.abs(dy - cyr) <= 2)
        .when(cat.isin(*MARRIAGE_GROUP),
              F.exists(F.coalesce("_my", F.array().cast("array<int>")), lambda m: F.abs(dy - m) <= 2))
        .otherwise(F.lit(True))
    )
    hit = F.col("file_id").isNotNull() & F.coalesce(year_ok, F.lit(False))
    keys = [c_ for c_ in cy.columns]
    g = j.groupBy(*keys).agg(
        F.bool_or(hit).alias("has_document"),
        F.bool_or(hit & F.col("_has_text")).alias("has_transcript"),
        F.array_sort(F.collect_set(F.when(hit, F.col("file_id")))).alias("_files"),
    )
    status = (
        F.when(cat.isin(*INDEX_CATEGORIES), "INDEX_ONLY")
        .when((cat == "OTHER_NO_FILE") | ((cat == "OTHER") & F.col("provider_id").isNull()), "NOT_APPLICABLE")
        .when(F.col("has_transcript"), "COVERED")
        .when(F.col("has_document"), "DOCUMENT_NO_TRANSCRIPT")
        .otherwise("UNCOVERED")
    )
    return g.select(
        *keys, F.coalesce("has_document", F.lit(False)).alias("has_document"),
        F.coalesce("has_transcript", F.lit(False)).alias("has_transcript"),
        F.when(F.size("_files") > 0, F.array_join("_files", ",")).alias("matched_file_ids"),
        status.alias("coverage_status"),
    )


def uncovered_people(cov: DataFrame, life: DataFrame, branches: DataFrame, k: int = 50) -> DataFrame:
    u = cov.where(F.col("coverage_status") == "UNCOVERED").groupBy("tree_id", "person_id").agg(
        F.count(F.lit(1)).alias("uncovered_citations"),
        F.array_sort(F.collect_set("source_title")).alias("missing_source_titles"),
    )
    x = u.join(life.select("tree_id", "person_id", "display_name", "birth_year", "death_year"),
               ["tree_id", "person_id"], "left").join(
        branches.select("tree_id", "person_id", "branch_label"), ["tree_id", "person_id"], "left")
    w = Window.partitionBy("tree_id").orderBy(F.desc("uncovered_citations"), F.asc("person_id"))
    return x.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "tree_id", "rank", "person_id", "display_name", "birth_year", "death_year", "branch_label",
        "uncovered_citations", "missing_source_titles",
    )


# ---- fact comparison ------------------------------------------------------------------------
COMPARISON_COLUMNS = [
    "tree_id", "person_id", "file_id", "fact_type", "transcript_value", "tree_value", "status", "severity", "note",
]
# Military rank words that are not occupations when they appear as one.
MILITARY_RANKS = [
    "private", "pte", "corporal", "cpl", "lance corporal", "l/cpl", "sergeant", "sgt", "serjeant",
    "lieutenant", "lt", "captain", "capt", "major", "colonel", "col", "gunner",
]


def _facts(facts: DataFrame, fact_type: str) -> DataFrame:
    return facts.where(
        (F.col("fact_type") == fact_type) & F.col("confidence").isin("high", "medium")
    ).select("file_id", "person_id", "fact_value", "fact_year").distinct()


def _with_tree(facts: DataFrame, trans_files: DataFrame) -> DataFrame:
    return facts.join(trans_files, "file_id", "left")


def compare_year(facts: DataFrame, life: DataFrame, files: DataFrame, fact_type: str, life_col: str,
                 severity: Column | None = None) -> DataFrame:
    f = _facts(facts, fact_type).join(files.select("file_id", "tree_id"), "file_id")
    x = f.join(life.select("tree_id", "person_id", F.col(life_col).alias("_tree")), ["tree_id", "person_id"], "left")
    ty = F.coalesce(F.col("fact_year"), year_prefix(F.col("fact_value")))
    x = x.withColumn("_ty", ty).withColumn("_gap", F.abs(F.col("_ty") - F.col("_tree")))
    status = (
        F.when(F.col("_tree").isNull(), "TRANSCRIPT_ONLY")
        .when(F.col("_gap") <= 1, "MATCH")
        .otherwise("CONFLICT")
    )
    g = F.col("_gap")
    if fact_type == "birth_year":
        sev = F.when(g == 1, "LOW").when(g.between(2, 3), "MEDIUM").when(g > 3, "HIGH")
    else:
        sev = F.when(g == 2, "MEDIUM").when(g > 2, "HIGH")
    note = F.when(F.col("_tree").isNull(), F.lit("tree has no value")).when(
        F.col("_ty").isNull(), F.lit("transcript year unreadable")
    ).otherwise(F.concat(F.lit("gap "), g.cast("string"), F.lit(" years")))
    return x.select(
        "tree_id", "person_id", "file_id", F.lit(fact_type).alias("fact_type"),
        F.col("_ty").cast("string").alias("transcript_value"), F.col("_tree").cast("string").alias("tree_value"),
        status.alias("status"), sev.alias("severity"), note.alias("note"),
    )


def compare_birth_place(facts: DataFrame, life: DataFrame, files: DataFrame) -> DataFrame:
    f = _facts(facts, "birth_place").join(files.select("file_id", "tree_id"), "file_id")
    x = f.join(life.select("tree_id", "person_id", F.col("birth_place").alias("_tree")), ["tree_id", "person_id"], "left")
    a, b = norm_text("fact_value"), norm_text("_tree")
    a1, b1 = F.trim(F.substring_index(a, ",", 1)), F.trim(F.substring_index(b, ",", 1))
    equal = a == b
    status = (
        F.when(F.col("_tree").isNull(), "TRANSCRIPT_ONLY")
        .when(equal | F.contains(a, b1) | F.contains(b, a1), "MATCH")
        .otherwise("CONFLICT")
    )
    sev = F.when(~equal, "MEDIUM")  # NULL unless both values are known
    note = F.when(F.col("_tree").isNull(), F.lit("tree has no birth place")).when(equal, F.lit("same place")).otherwise(
        F.lit("places differ in wording or detail"))
    return x.select(
        "tree_id", "person_id", "file_id", F.lit("birth_place").alias("fact_type"),
        F.col("fact_value").alias("transcript_value"), F.col("_tree").alias("tree_value"),
        status.alias("status"), sev.alias("severity"), note.alias("note"),
    )


def compare_occupation(facts: DataFrame, timeline: DataFrame, files: DataFrame) -> DataFrame:
    """Occupation facts against every OCCU value in the person's timeline; rank words are ignored.

    Values match if all words of one stand side by side in the other: "miner" is in "coal miner", but
    "master mariner" is not "master builder".  Values without a letter or digit are left out.
    """
    f = _facts(facts, "occupation").join(files.select("file_id", "tree_id"), "file_id")
    f = f.where(~norm_text("fact_value").isin(MILITARY_RANKS) & F.col("fact_value").rlike(r"[\p{L}\p{N}]"))
    occ = timeline.where((F.col("type") == "OCCU") & F.col("value").rlike(r"[\p{L}\p{N}]")).groupBy("tree_id", "person_id").agg(
        F.array_sort(F.collect_set(F.trim("value"))).alias("_occ")
    )
    x = f.join(occ, ["tree_id", "person_id"], "left")

    def words(c: Column) -> Column:
        return F.concat(F.lit(" "), F.trim(F.regexp_replace(F.lower(c), r"[^\p{L}\p{N}]+", " ")), F.lit(" "))

    v = words(F.col("fact_value"))
    hit = F.exists(F.coalesce("_occ", F.array().cast("array<string>")),
                   lambda o: F.contains(words(o), v) | F.contains(v, words(o)))
    status = F.when(F.col("_occ").isNull(), "TRANSCRIPT_ONLY").when(hit, "MATCH").otherwise("CONFLICT")
    sev = F.when(status == "CONFLICT", "LOW")
    return x.select(
        "tree_id", "person_id", "file_id", F.lit("occupation").alias("fact_type"),
        F.col("fact_value").alias("transcript_value"), F.array_join("_occ", "; ").alias("tree_value"),
        status.alias("status"), sev.alias("severity"),
        F.when(F.col("_occ").isNull(), F.lit("no occupation in tree")).otherwise(
            F.concat(F.lit("tree occupations: "), F.array_join("_occ", ", "))).alias("note"),
    )


def conflict_queue(comparisons: DataFrame, life: DataFrame) -> DataFrame:
    """Conflicts plus transcript-only birth year, death year and birth place, by severity then name.

    Positions count within groups of one severity and the first letters of a name; each group starts where
    the groups before it end.  So many tasks share the ranking of a large tree.
    """
    x = comparisons.where(
        (F.col("status") == "CONFLICT")
        | ((F.col("status") == "TRANSCRIPT_ONLY") & F.col("fact_type").isin("birth_year", "death_year", "birth_place"))
    ).join(life.select("tree_id", "person_id", "display_name"), ["tree_id", "person_id"], "left")
    severity = F.when(F.col("severity") == "HIGH", 1).when(F.col("severity") == "MEDIUM", 2).when(
        F.col("severity") == "LOW", 3).otherwise(4)
    # Unnamed people come last and all names sort after the group that their first letters give.
    letters = F.concat(F.when(F.col("display_name").isNull(), "1").otherwise("0"), F.coalesce(F.substring("display_name", 1, 3), F.lit("")))
    x = x.withColumn("_severity", severity).withColumn("_letters", letters)
    group = ["tree_id", "_severity", "_letters"]
    before = Window.partitionBy("tree_id").orderBy("_severity", "_letters").rowsBetween(Window.unboundedPreceding, -1)
    starts = x.groupBy(*group).agg(F.count(F.lit(1)).alias("_n")).select(
        *group, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy(*group).orderBy("display_name", "person_id", "file_id", "fact_type", "transcript_value", "note")
    return x.withColumn("_place", F.row_number().over(within)).join(starts, group).select(
        "tree_id", (F.col("_start") + F.col("_place")).cast("int").alias("queue_position"), "person_id", "display_name",
        "file_id", "fact_type", "transcript_value", "tree_value", "status", "severity", "note",
    )


def linkage_summary(matches: DataFrame, coverage: DataFrame, comparisons: DataFrame) -> DataFrame:
    """Counts of matches, coverage statuses and comparison outcomes in one long table."""
    m = matches.groupBy("tree_id", F.col("confidence").alias("k1"), F.col("method").alias("k2")).agg(
        F.count(F.lit(1)).alias("n")).withColumn("section", F.lit("match")).withColumn("k3", F.lit(None).cast("string"))
    c = coverage.groupBy("tree_id", F.col("coverage_status").alias("k1")).agg(F.count(F.lit(1)).alias("n")).select(
        "tree_id", "k1", F.lit(None).cast("string").alias("k2"), "n", F.lit("coverage").alias("section"),
        F.lit(None).cast("string").alias("k3"))
    k = comparisons.groupBy("tree_id", F.col("status").alias("k1"), F.col("severity").alias("k2"),
                            F.col("fact_type").alias("k3")).agg(F.count(F.lit(1)).alias("n")).withColumn(
        "section", F.lit("comparison"))
    out = m.unionByName(c).unionByName(k)
    return out.select("tree_id", "section", F.col("k1").alias("key1"), F.col("k2").alias("key2"),
                      F.col("k3").alias("key3"), F.col("n").alias("count"))
