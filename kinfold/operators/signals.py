"""Research signals: per-person context, 42 boolean signals, their applicability and the long form.

Every input is first aggregated to one row per person and only then joined, so
no join multiplies documents by citations by comparisons.  Signals and their
applicability are Column predicates evaluated in one projection; the long form
is an `unpivot` of that one wide row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinfold.functions.rules import SIGNALS

KEY = ["tree_id", "person_id"]


def current_story_status(story: DataFrame) -> DataFrame:
    """The latest edit of each person's story record; written NULL counts as false."""
    cols = ["story_written", "story_title", "story_doc_id", "story_url", "published_at", "updated_at"]
    order = F.struct(
        "updated_at", F.coalesce("story_written", F.lit(False)), F.col("story_doc_id").isNotNull(), "story_doc_id"
    )
    g = story.groupBy(*KEY).agg(F.max_by(F.struct(*cols), order).alias("_s"))
    return g.select(*KEY, *[F.col(f"_s.{c}").alias(c) for c in cols]).withColumn(
        "story_written", F.coalesce("story_written", F.lit(False))
    )


def document_context(matches: DataFrame, trans: DataFrame, coverage: DataFrame, comparisons: DataFrame) -> DataFrame:
    """Per person: citation and coverage counts, matched-document flags and comparison flags."""
    cov = coverage.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("citation_count"),
        F.count_if(F.col("coverage_status") == "UNCOVERED").alias("uncovered_count"),
        F.bool_or(F.col("coverage_status") == "DOCUMENT_NO_TRANSCRIPT").alias("has_untranscribed_document"),
    )
    ftypes = trans.groupBy("file_id").agg(
        F.collect_set("doc_type_detected").alias("_t"),
        F.bool_or(F.col("text").isNotNull() & (F.col("doc_type_detected") != "BMDIndex")).alias("_tx"),
    )
    docs = matches.select(*KEY, "file_id").join(ftypes, "file_id", "left").groupBy(*KEY).agg(
        F.count_distinct("file_id").alias("matched_files"),
        F.count_distinct(F.when(F.col("_tx"), F.col("file_id"))).alias(
            "non_index_files"),
        F.bool_or(F.array_contains("_t", "MilitaryRecord")).alias("has_military_document"),
        F.bool_or(F.array_contains("_t", "NewspaperClipping")).alias("has_newspaper"),
        F.bool_or(F.arrays_overlap("_t", F.array(F.lit("Will"), F.lit("Probate")))).alias("has_will_or_probate"),
    )
    cmp_ = comparisons.groupBy(*KEY).agg(
        F.bool_or(F.col("status") == "CONFLICT").alias("has_conflict"),
        F.bool_or(F.col("status") == "TRANSCRIPT_ONLY").alias("has_transcript_only"),
    )
    people = cov.select(*KEY).unionByName(docs.select(*KEY)).unionByName(cmp_.select(*KEY)).distinct()
    x = people.join(cov, KEY, "left").join(docs, KEY, "left").join(cmp_, KEY, "left")
    ints = ["citation_count", "uncovered_count", "matched_files", "non_index_files"]
    bools = ["has_untranscribed_document", "has_military_document", "has_newspaper", "has_will_or_probate",
             "has_conflict", "has_transcript_only"]
    return x.select(
        *KEY, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ints],
        *[F.coalesce(F.col(c), F.lit(False)).alias(c) for c in bools],
        (F.coalesce("matched_files", F.lit(0)) == 0).alias("no_documents"),
    )


def dna_context(pdna: DataFrame, paths: DataFrame, ancestors: DataFrame) -> DataFrame:
    roles = pdna.groupBy(*KEY).agg(
        F.bool_or(F.col("role") == "match").alias("dna_match_tag"),
        F.bool_or(F.col("role") == "ancestor").alias("dna_ancestor_tag"),
        F.bool_or((F.col("role") == "match") & F.col("citation_line_no").isNotNull()).alias("dna_kit_citation"),
    )
    return (
        roles.join(paths.select(*KEY, F.col("incomplete").alias("dna_path_incomplete")), KEY, "left")
        .join(ancestors.select(*KEY, F.col("unverified").alias("dna_ancestor_unverified")), KEY, "left")
    )


def person_context(lifespan: DataFrame, life: DataFrame, summary: DataFrame, evidence: DataFrame,
                   census: DataFrame, lineage: DataFrame, docs: DataFrame, dnactx: DataFrame,
                   story: DataFrame, branches: DataFrame) -> DataFrame:
    """One row per person with at least one dated event, carrying every input a signal reads."""
    x = (
        lifespan.select(*KEY, "birth_year", "death_year", "first_year", "last_year", "max_age", "dated_events",
                        "end_year", "span")
        .join(life.select(*KEY, "display_name", "sex", "given_name", "surname"), KEY, "left")
        .join(summary.drop("birth_place", "death_place"), KEY, "left")
        .join(life.select(*KEY, "birth_place", "death_place"), KEY, "left")
        .join(evidence.select(*KEY, "total_facts", "total_sources", "avg_sources_per_fact", "family_events",
                              "sourced_family_events"), KEY, "left")
        .join(census.select(*KEY, "expected", "missing_count"), KEY, "left")
        .join(lineage.select(*KEY, "proximity", "depth"), KEY, "left")
        .join(docs, KEY, "left")
        .join(dnactx, KEY, "left")
        .join(story.select(*KEY, "story_written"), KEY, "left")
        .join(branches.select(*KEY, "branch_id", "branch_label"), KEY, "left")
    )
    return x


def _c(name: str, default=None) -> Column:
    c = F.col(name)
    return c if default is None else F.coalesce(c, F.lit(default))


def signal_predicates(as_of: dt.date) -> dict[str, Column]:
    """The firing rule of each signal over the person context; an unknown condition is false."""
    by, dy = F.col("birth_year"), F.col("death_year")
    now = F.lit(as_of.year)
    young_death = dy.isNotNull() & by.isNotNull() & ((dy - by) < 16)
    marriages, kids = _c("num_marriages", 0), _c("num_child_births", 0)
    family = (marriages + kids) > 0
    military_doc = _c("has_military_document", False)

    def not_day(prec: str, year: Column) -> Column:
        return year.isNotNull() & (year >= 1837) & (F.coalesce(F.col(prec), F.lit("NONE")) != "DAY")

    def vague_place(col: str) -> Column:
        return F.col(col).isNull() | ~F.col(col).contains(",")

    census_any_zero = F.lit(False)
    for y in (1841, 1851, 1861, 1871, 1881, 1891, 1901, 1911, 1921, 1939):
        census_any_zero = census_any_zero | (_c(f"census_{y}", 0) == 0)
    p = {
        "NO_BIRTH_RECORDED": by.isNull(),
        "NO_DEATH_RECORDED": dy.isNull() & (F.col("end_year") < now) & (by.isNull() | (by <= 1930)),
        "NO_MARRIAGES": (marriages == 0) & ~young_death,
        "NO_CHILDREN": (kids == 0) & (_c("proximity", 99) <= 1) & ~young_death,
        "MISSING_PARENT": _c("num_parents", 0) < 2,
        "MISSING_CENSUS_COVERAGE": _c("missing_count", 0) > 0,
        "UNCOVERED_SOURCES": _c("uncovered_count", 0) > 1,
        "DOCS_NOT_TRANSCRIBED": _c("has_untranscribed_document", False),
        "LATE_LIFE_GAP": dy.isNull() & (F.col("last_year") < by + 40),
        "EARLY_LIFE_ONLY": (F.col("max_age") <= 25) & family,
        "CHILD_GAPS": (_c("max_days_between_child_births", 0) > 730) | ((marriages > 0) & (kids == 0)),
        "UNCONFIRMED_MILITARY": by.between(1880, 1928) & (_c("num_military", 0) == 0) & ~military_doc,
        "MISSING_OCCUPATION": (F.col("sex") == "M") & (_c("num_occupations", 0) == 0) & (F.col("end_year") >= by + 18),
        "MISSING_BURIAL": (dy >= 1837) & (_c("num_burials", 0) == 0),
        "NO_RESIDENCE": (_c("span", 0) >= 20) & (_c("num_residences", 0) == 0),
        "NO_DOCUMENTS_AT_ALL": _c("matched_files", 0) == 0,
        "FACT_CONFLICT": _c("has_conflict", False),
        "TRANSCRIPT_ONLY_FACTS": _c("has_transcript_only", False),
        "VERY_LOW_EVIDENCE_DENSITY": F.col("avg_sources_per_fact").isNull() | (F.col("avg_sources_per_fact") < 0.3),
        "LOW_EVIDENCE_DENSITY": F.col("avg_sources_per_fact").isNull() | (F.col("avg_sources_per_fact") < 1.0),
        "SINGLE_SOURCE_DEPENDENCE": (_c("total_sources", 0) == 1) & (_c("total_facts", 0) >= 3),
        "UNSOURCED_FAMILY_EVENTS": _c("family_events", 0) > _c("sourced_family_events", 0),
        "IMPRECISE_DATES": not_day("birth_date_precision", by) | not_day("death_date_precision", dy)
        | not_day("marriage_date_precision", F.col("earliest_marriage_year")),
        "INCOMPLETE_NAME": ~_c("has_given_name", False) | ~_c("has_surname", False),
        "IMPRECISE_PLACES": (by >= 1600) & (vague_place("birth_place") | (dy.isNotNull() & vague_place("death_place"))),
        "MIGRANT": (_c("num_migration", 0) > 0) | (_c("num_countries", 0) > 1),
        "CONFIRMED_MILITARY": (_c("num_military", 0) > 0) | military_doc,
        "YOUNG_DEATH": dy.isNotNull() & F.col("span").between(16, 40),
        "NEWSPAPER_MENTION": _c("has_newspaper", False),
        "WILL_OR_PROBATE": _c("has_will_or_probate", False),
        "LARGE_FAMILY": kids >= 6,
        "STORY_WRITTEN": _c("story_written", False),
        "MULTIPLE_SPOUSES": _c("num_family_units", 0) > 1,
        "TRANSCRIPT_RICH": _c("non_index_files", 0) >= 2,
        "VARIED_OCCUPATIONS": _c("num_occupations", 0) > 1,
        "POSSIBLE_MARRIAGE": (F.col("sex") == "F") & (_c("census_1939", 0) == 1) & (marriages == 0),
        "POSSIBLE_CHILDREN": (F.col("sex") == "F") & (_c("census_1911", 0) == 1) & (by <= 1895),
        "POSSIBLE_RESIDENCE": (_c("num_residences", 0) == 0) & (family | census_any_zero),
        "DNA_CITATION_MISSING": _c("dna_match_tag", False) & ~_c("dna_kit_citation", False),
        "DNA_PATH_INCOMPLETE": _c("dna_path_incomplete", False),
        "NO_DNA_CORROBORATION": (_c("proximity", 99) == 0) & F.col("depth").between(1, 6) & ~_c("dna_ancestor_tag", False),
        "COMMON_ANCESTOR_UNVERIFIED": _c("dna_ancestor_unverified", False),
    }
    return {k: F.coalesce(v, F.lit(False)) for k, v in p.items()}


def _restriction(name: str, value, as_of: dt.date) -> Column:
    by = F.col("birth_year")
    if name == "min_birth_year":
        return by >= value
    if name == "max_birth_year":
        return by <= value
    if name == "sex_restriction":
        return F.col("sex").isNull() | (F.col("sex") == value)
    if name == "requires_expected_to_die":
        return F.col("end_year") < as_of.year
    if name == "requires_lifespan_gte":
        return _c("span", 0) >= value
    if name == "requires_survived_past_40":
        return F.col("end_year") >= by + 40
    if name == "requires_working_age":
        return F.col("end_year") >= by + 18
    if name == "requires_census_years":
        return F.size(F.coalesce("expected", F.array().cast("array<int>"))) > 0
    if name == "requires_post_1837_event":
        return (by >= 1837) | (F.col("death_year") >= 1837) | (F.col("earliest_marriage_year") >= 1837)
    if name == "requires_has_document":
        return _c("matched_files", 0) > 0
    if name == "requires_transcript":
        return _c("non_index_files", 0) > 0
    if name == "requires_citations":
        return _c("citation_count", 0) > 0
    if name == "requires_family_events":
        return (_c("num_marriages", 0) + _c("num_child_births", 0)) > 0
    if name == "requires_proximity_lte":
        return _c("proximity", 99) <= value
    if name == "requires_total_facts_gte":
        return _c("total_facts", 0) >= value
    if name == "requires_death_recorded":
        return F.col("death_year") >= 1837
    if name == "not_young_death":
        dy = F.col("death_year")
        return ~(dy.isNotNull() & by.isNotNull() & ((dy - by) < 16))
    if name == "requires_dna_match_tag":
        return _c("dna_match_tag", False)
    if name == "requires_dna_ancestor_tag":
        return _c("dna_ancestor_tag", False)
    if name == "requires_generation_lte":
        return _c("depth", 999) <= value
    raise ValueError(f"unknown restriction {name}")


def applicability_predicates(as_of: dt.date) -> dict[str, Column]:
    out = {}
    for code, _cat, _intent, _base, _dim, always, restr in SIGNALS:
        if always or not restr:
            out[code] = F.lit(True)
            continue
        cond = F.lit(True)
        for name, value in restr.items():
            cond = cond & _restriction(name, value, as_of)
        out[code] = F.coalesce(cond, F.lit(False))
    return out


CONTEXT_COLUMNS = [
    "display_name", "sex", "birth_year", "death_year", "first_year", "last_year", "end_year", "span", "proximity",
    "depth", "branch_id", "branch_label", "total_facts", "total_sources", "avg_sources_per_fact", "citation_count",
    "uncovered_count", "matched_files", "story_written",
]


def person_signals(ctx: DataFrame, as_of: dt.date) -> DataFrame:
    """One wide row per person: each signal's fired flag (SIGNAL_*) and applicable flag (APPLIES_*)."""
    fired = signal_predicates(as_of)
    applies = applicability_predicates(as_of)
    return ctx.select(
        *KEY, *CONTEXT_COLUMNS,
        *[fired[c].alias(f"SIGNAL_{c}") for c, *_ in SIGNALS],
        *[applies[c].alias(f"APPLIES_{c}") for c, *_ in SIGNALS],
    )


def signals_long(wide: DataFrame, fired_only: bool = False) -> DataFrame:
    """One row per person and signal code with fired and applicable flags (or fired rows only)."""
    pairs = F.array(*[
        F.struct(F.lit(c).alias("signal_code"), F.col(f"SIGNAL_{c}").alias("fired"),
                 F.col(f"APPLIES_{c}").alias("applicable"))
        for c, *_ in SIGNALS
    ])
    x = wide.select(*KEY, F.inline(pairs))
    return x.where(F.col("fired")) if fired_only else x
