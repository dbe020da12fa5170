"""Entity extraction from the nested line table of each tree's chosen export.

"First" means the lowest line_no (`min` of a (line_no, value) struct) and
"greatest" means string order.  An entity and the lines that describe it share
a record, so each entity is read in one shuffle: an aggregate per record, or a
window keyed by the owning line (event, citation, source, child link), never an
aggregate joined back to the rows it came from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinfold.functions.columns import bounded_broadcast, greatest_of


# Entries of a person's record that say something about the person but are no event to take part in.
NOT_TAKEN_PART_IN = ["NAME", "SEX", "FACT"]
# What spouses and parents take part in besides the events of their own records.
CHILD_EVENTS = ["BIRT", "BAPM", "CHR"]
SHARED_EVENTS = ["MARR", *CHILD_EVENTS]


def latest_hierarchy(hier: DataFrame, latest: DataFrame) -> DataFrame:
    """Hierarchy rows of each tree's chosen file, with tree_id."""
    return hier.join(bounded_broadcast(latest.select("file_id", "tree_id")), "file_id")


def events(h: DataFrame) -> DataFrame:
    """One row per event root line in person and family records.

    Everything an event needs lies in its own record, so one shuffle by (tree_id, record_xref) serves all
    of it with windows and no joins: the event's position is a running count of event rows, its ordinal a
    running count per tag, and its first DATE, PLAC and TYPE children and its notes come from a window
    keyed by the event line (direct children only for the attributes; unblocked NOTE lines under the event,
    in line order, for the note).  Only these lines are shuffled, and only notes with their folded text.
    `event_id` is the event's readable key, whose SHA-256 is its public id.
    """
    rec = h.where(F.col("record_xref").startswith("@I") | F.col("record_xref").startswith("@F"))
    is_event = (F.col("line_no") == F.col("event_line_no")) & ~F.col("blocked")
    attribute = (F.col("parent_line_no") == F.col("event_line_no")) & F.col("tag").isin("DATE", "PLAC", "TYPE")
    is_note = (F.col("tag") == "NOTE") & ~F.col("blocked") & F.col("event_line_no").isNotNull()
    x = rec.where(is_event | attribute | is_note).select(
        "tree_id", "file_id", "record_xref", "line_no", "tag", "value", F.when(is_note, F.col("full_text")).alias("full_text"),
        "parent_line_no", "event_line_no", "blocked", F.coalesce(is_event, F.lit(False)).cast("int").alias("_ev"),
    ).repartition("tree_id", "record_xref")
    upto = (Window.unboundedPreceding, Window.currentRow)
    w_seq = Window.partitionBy("tree_id", "record_xref").orderBy("line_no").rowsBetween(*upto)
    w_ord = Window.partitionBy("tree_id", "record_xref", "tag").orderBy("line_no").rowsBetween(*upto)
    w_ev = Window.partitionBy("tree_id", "record_xref", "event_line_no").orderBy("line_no").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    kid = F.col("parent_line_no") == F.col("event_line_no")

    def first_child(tag: str) -> Column:
        return F.min(F.when(kid & (F.col("tag") == tag), F.struct("line_no", "value"))).over(w_ev).getField("value")

    notes = F.collect_list(F.when((F.col("tag") == "NOTE") & ~F.col("blocked"), F.col("full_text"))).over(w_ev)
    ev = x.select(
        "*",
        F.sum("_ev").over(w_seq).cast("int").alias("sequence"),
        F.sum("_ev").over(w_ord).cast("int").alias("ordinal"),
        first_child("DATE").alias("date_raw"),
        first_child("PLAC").alias("place_raw"),
        first_child("TYPE").alias("subtype"),
        notes.alias("_notes"),
    ).where(F.col("_ev") == 1)
    ev = ev.withColumn("event_id", F.concat_ws("|", "record_xref", "tag", F.col("sequence").cast("string")))
    return ev.select(
        "tree_id", "event_id", "record_xref", "line_no", F.col("tag").alias("type"), "subtype", "value", "date_raw",
        "place_raw", F.when(F.size("_notes") > 0, F.array_join("_notes", "\n\n")).alias("note"),
        "sequence", "ordinal", "file_id",
    )


def sources(h: DataFrame) -> DataFrame:
    """Level-0 source records with their first title, author, publication, text and repository, and notes.

    The source line, its level-1 fields and every NOTE under it share the source line as owner (its own
    line, else the row's source root), so one window per owner reads them all without joins.
    """
    root = (F.col("level") == 0) & (F.col("tag") == "SOUR")
    tags = ["TITL", "AUTH", "PUBL", "TEXT", "REPO"]
    names = ["title", "author", "publication", "text", "repository_xref"]
    under = F.col("source_root_line_no").isNotNull() & (
        ((F.col("level") == 1) & F.col("tag").isin(tags)) | (F.col("tag") == "NOTE"))
    x = h.where(root | under).select(
        "tree_id", "file_id", "line_no", "level", "tag", "xref_id", "full_text", "parent_line_no",
        root.alias("_root"), F.when(root, F.col("line_no")).otherwise(F.col("source_root_line_no")).alias("_owner"),
    )
    w = Window.partitionBy("tree_id", "file_id", "_owner").orderBy("line_no").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    field = [
        F.min(F.when((F.col("level") == 1) & (F.col("tag") == t) & (F.col("parent_line_no") == F.col("_owner")),
                     F.struct("line_no", "full_text"))).over(w).getField("full_text").alias(n)
        for t, n in zip(tags, names)
    ]
    notes = F.collect_list(F.when(F.col("tag") == "NOTE", F.col("full_text"))).over(w)
    out = x.select("*", *field, notes.alias("_notes")).where(F.col("_root") & F.col("xref_id").isNotNull())
    return out.select(
        "tree_id", F.col("xref_id").alias("source_xref"), *names,
        F.when(F.size("_notes") > 0, F.array_join("_notes", "\n\n")).alias("note"),
    )


def _citation_fields(h: DataFrame, is_cit: Column, tags: list[str], names: list[str]) -> DataFrame:
    """Citation lines picked by `is_cit`, each with the first full_text of each tag among the lines under it.

    Only the citation lines and the tagged lines below citations are shuffled, once, by the citation they
    belong to; a window over that group reads the fields, so no aggregate has to be joined back.
    """
    under = F.col("citation_root_line_no").isNotNull() & F.col("tag").isin(tags)
    x = h.where(is_cit | under).select(
        "tree_id", "file_id", "record_xref", "line_no", "tag", "value", "full_text", "event_line_no",
        is_cit.alias("_cit"),
        F.when(is_cit, F.col("line_no")).otherwise(F.col("citation_root_line_no")).alias("_owner"),
    )
    w = Window.partitionBy("tree_id", "file_id", "_owner")
    fields = [
        F.min(F.when(~F.col("_cit") & (F.col("tag") == t), F.struct("line_no", "full_text"))).over(w)
        .getField("full_text").alias(n)
        for t, n in zip(tags, names)
    ]
    return x.select("*", *fields).where(F.col("_cit"))


def event_citations(h: DataFrame, ev: DataFrame) -> DataFrame:
    """Source citations made inside events."""
    tags = ["DATE", "PAGE", "TEXT", "NOTE", "WWW", "_APID", "_HPID", "_WPID"]
    names = ["date_raw", "page", "text", "note", "url", "apid", "hpid", "wpid"]
    is_cit = (F.col("tag") == "SOUR") & (F.col("level") >= 2) & F.col("event_line_no").isNotNull()
    cit = _citation_fields(h, is_cit, tags, names)
    out = cit.join(
        ev.select("file_id", F.col("line_no").alias("event_line_no"), "event_id"), ["file_id", "event_line_no"]
    )
    return out.select("tree_id", "event_id", F.col("value").alias("source_xref"), "line_no", *names)


def person_citations(h: DataFrame) -> DataFrame:
    """Level-1 source citations on person records, outside any event."""
    tags = ["PAGE", "DATE", "TEXT", "NOTE", "WWW"]
    names = ["page", "date_raw", "text", "note", "url"]
    is_cit = (F.col("tag") == "SOUR") & (F.col("level") == 1) & F.col("record_xref").startswith("@I")
    cit = _citation_fields(h, is_cit, tags, names)
    return cit.select("tree_id", F.col("record_xref").alias("person_id"), F.col("value").alias("source_xref"),
                      "line_no", *names)


def _name_parts(name: Column) -> tuple[Column, Column]:
    """(given name, surname) of a recorded name: the surname sits between the first two slashes."""
    pat = r"^([^/]*)/([^/]*)/(.*)$"
    has = name.rlike(pat)
    given = F.when(has, F.concat(F.regexp_extract(name, pat, 1), F.regexp_extract(name, pat, 3))).otherwise(name)
    surname = F.when(has, F.regexp_extract(name, pat, 2))
    g, s = F.trim(given), F.trim(surname)
    return F.when(g != "", g), F.when(s != "", s)


def split_names(persons: DataFrame) -> DataFrame:
    """Given name and surname from each recorded name."""
    given, surname = _name_parts(F.col("name_raw"))
    return persons.where(F.col("name_raw").isNotNull()).select(
        "tree_id",
        "person_id",
        given.alias("given_name"),
        surname.alias("surname"),
        F.lit("as_recorded").alias("name_type"),
    )


def persons(h: DataFrame) -> DataFrame:
    """One row per person record with name parts, sex, suffix, description and note.

    One aggregate per record: level-1 attributes directly, and the GIVN / SURN lines of the record
    gathered as a small array from which those under the first NAME line are picked afterwards.
    """
    recs = h.where(F.col("record_xref").startswith("@I"))
    lvl1 = F.col("level") == 1
    part = F.struct(F.col("line_no").alias("l"), F.col("parent_line_no").alias("p"), F.col("tag").alias("t"),
                    F.col("value").alias("v"))
    g = recs.groupBy("tree_id", "record_xref").agg(
        F.bool_or((F.col("level") == 0) & (F.col("tag") == "INDI")).alias("_indi"),
        F.min(F.when(lvl1 & (F.col("tag") == "NAME"), F.struct("line_no", "value"))).alias("_name"),
        F.max(F.when(lvl1 & (F.col("tag") == "SEX"), F.col("value"))).alias("sex"),
        F.max(F.when(lvl1 & (F.col("tag") == "NSFX"), F.col("value"))).alias("suffix"),
        F.max(F.when(lvl1 & (F.col("tag") == "DSCR"), F.col("value"))).alias("description"),
        F.max(F.when(lvl1 & (F.col("tag") == "NOTE"), F.col("full_text"))).alias("note"),
        F.collect_list(F.when(F.col("tag").isin("GIVN", "SURN"), part)).alias("_parts"),
    ).where(F.col("_indi"))

    def first_part(tag: str) -> Column:
        mine = F.filter("_parts", lambda x: (x.t == tag) & (x.p == F.col("_name.line_no")))
        return F.array_min(mine).getField("v")

    p = g.select(
        "tree_id", F.col("record_xref").alias("person_id"), F.col("_name.value").alias("name_raw"),
        first_part("GIVN").alias("given_name_raw"), first_part("SURN").alias("surname_raw"),
        "sex", "suffix", "description", "note",
    )
    given, surname = _name_parts(F.col("name_raw"))
    return p.select(
        "tree_id", "person_id", "name_raw", "given_name_raw", "surname_raw", given.alias("given_name"),
        surname.alias("surname"), "sex", "suffix", "description", "note",
    )


def families(h: DataFrame) -> DataFrame:
    lvl1 = F.col("level") == 1
    g = h.where(F.col("record_xref").startswith("@F")).groupBy("tree_id", "record_xref").agg(
        F.bool_or((F.col("level") == 0) & (F.col("tag") == "FAM")).alias("_fam"),
        F.max(F.when(lvl1 & (F.col("tag") == "HUSB"), F.col("value"))).alias("husband_id"),
        F.max(F.when(lvl1 & (F.col("tag") == "WIFE"), F.col("value"))).alias("wife_id"),
        F.max(F.when(lvl1 & (F.col("tag") == "_SREL"), F.col("value"))).alias("relationship_type"),
    )
    return g.where(F.col("_fam")).select(
        "tree_id", F.col("record_xref").alias("family_id"), "husband_id", "wife_id", "relationship_type"
    )


def family_children(h: DataFrame) -> DataFrame:
    """CHIL lines of family records with the first _FREL / _MREL under each, via one window per CHIL line."""
    is_chil = (F.col("level") == 1) & (F.col("tag") == "CHIL") & F.col("record_xref").startswith("@F")
    rel = F.col("parent_line_no").isNotNull() & F.col("tag").isin("_FREL", "_MREL")
    x = h.where(is_chil | rel).select(
        "tree_id", "file_id", "record_xref", "line_no", "tag", "value", is_chil.alias("_chil"),
        F.when(is_chil, F.col("line_no")).otherwise(F.col("parent_line_no")).alias("_owner"),
    )
    w = Window.partitionBy("tree_id", "file_id", "_owner")

    def first(tag: str) -> Column:
        return F.min(F.when(~F.col("_chil") & (F.col("tag") == tag), F.struct("line_no", "value"))).over(w).getField(
            "value")

    out = x.select("*", first("_FREL").alias("_f"), first("_MREL").alias("_m")).where(F.col("_chil"))
    return out.select(
        "tree_id", F.col("record_xref").alias("family_id"), F.col("value").alias("child_id"), "line_no",
        F.coalesce(F.lower("_f"), F.lit("biological")).alias("father_relation"),
        F.coalesce(F.lower("_m"), F.lit("biological")).alias("mother_relation"),
    )


def event_participants(ev: DataFrame, fams: DataFrame, kids: DataFrame) -> DataFrame:
    """Recorded principals, husband and wife on marriages, derived parents on child birth events."""
    e = ev.select("tree_id", "event_id", "record_xref", "type")
    principal = e.where(F.col("record_xref").startswith("@I") & ~F.col("type").isin(NOT_TAKEN_PART_IN)).select(
        "tree_id", "event_id", F.col("record_xref").alias("person_id"), F.lit("principal").alias("role"),
        F.lit("recorded").alias("origin"),
    )
    marr = e.where(F.col("record_xref").startswith("@F") & (F.col("type") == "MARR")).join(
        fams.select("tree_id", F.col("family_id").alias("record_xref"), "husband_id", "wife_id"),
        ["tree_id", "record_xref"],
    )
    spouses = marr.select(
        "tree_id", "event_id",
        F.inline(F.array(
            F.struct(F.col("husband_id").alias("person_id"), F.lit("husband").alias("role")),
            F.struct(F.col("wife_id").alias("person_id"), F.lit("wife").alias("role")),
        )),
    ).where(F.col("person_id").isNotNull()).withColumn("origin", F.lit("recorded"))
    births = e.where(F.col("type").isin(CHILD_EVENTS)).select(
        "tree_id", "event_id", F.col("record_xref").alias("child_id")
    )
    kf = kids.select("tree_id", "family_id", "child_id", "father_relation", "mother_relation").join(
        fams.select("tree_id", "family_id", "husband_id", "wife_id"), ["tree_id", "family_id"]
    )
    derived = births.join(kf, ["tree_id", "child_id"]).select(
        "tree_id", "event_id",
        F.inline(F.array(
            F.struct(F.when(F.col("father_relation") == "biological", F.col("husband_id")).alias("person_id"),
                     F.lit("father").alias("role")),
            F.struct(F.when(F.col("mother_relation") == "biological", F.col("wife_id")).alias("person_id"),
                     F.lit("mother").alias("role")),
        )),
    ).where(F.col("person_id").isNotNull()).withColumn("origin", F.lit("derived"))
    return principal.unionByName(spouses).unionByName(derived).distinct()


def relationships(fams: DataFrame, kids: DataFrame) -> DataFrame:
    """Spouse edges (husband to wife) and parent-to-child edges."""
    spouse = fams.where(F.col("husband_id").isNotNull() & F.col("wife_id").isNotNull()).select(
        "tree_id", F.col("husband_id").alias("from_id"), F.col("wife_id").alias("to_id"), F.lit("spouse").alias("type"),
        F.lit(None).cast("string").alias("relation"), "family_id",
    )
    kf = kids.join(fams.select("tree_id", "family_id", "husband_id", "wife_id"), ["tree_id", "family_id"])
    parent = kf.select(
        "tree_id", "family_id", "child_id",
        F.inline(F.array(
            F.struct(F.col("husband_id").alias("from_id"), F.col("father_relation").alias("relation")),
            F.struct(F.col("wife_id").alias("from_id"), F.col("mother_relation").alias("relation")),
        )),
    ).where(F.col("from_id").isNotNull()).select(
        "tree_id", "from_id", F.col("child_id").alias("to_id"), F.lit("parent").alias("type"), "relation", "family_id"
    )
    return spouse.unionByName(parent).distinct()


def repositories(h: DataFrame) -> DataFrame:
    recs = h.where(F.col("record_xref").startswith("@R"))
    repo = recs.where((F.col("level") == 0) & (F.col("tag") == "REPO")).select("tree_id", "record_xref").distinct()
    attrs = recs.where(F.col("level") == 1).groupBy("tree_id", "record_xref").agg(
        greatest_of("NAME", "full_text").alias("name"),
        greatest_of("ADDR", "full_text").alias("address"),
        greatest_of("NOTE", "full_text").alias("note"),
    )
    return repo.join(attrs, ["tree_id", "record_xref"], "left").select(
        "tree_id", F.col("record_xref").alias("repository_id"), "name", "address", "note"
    )


def tags(h: DataFrame) -> DataFrame:
    lvl1 = h.where(F.col("level") == 1)
    t = h.where(F.col("record_xref").startswith("@T")).select("tree_id", "record_xref").distinct()
    attrs = lvl1.where(F.col("record_xref").startswith("@T")).groupBy("tree_id", "record_xref").agg(
        greatest_of("NAME", "value").alias("name"),
        greatest_of("NOTE", "value").alias("note"),
        greatest_of("_MTCAT", "value").alias("category_id"),
    )
    cats = lvl1.where(F.col("record_xref").startswith("@C")).groupBy("tree_id", F.col("record_xref").alias("category_id")).agg(
        greatest_of("NAME", "value").alias("category_name")
    )
    return (
        t.join(attrs, ["tree_id", "record_xref"], "left")
        .join(cats, ["tree_id", "category_id"], "left")
        .select("tree_id", F.col("record_xref").alias("tag_id"), "name", "note", "category_id", "category_name")
    )


def person_tags(h: DataFrame) -> DataFrame:
    return h.where(
        (F.col("level") == 1) & (F.col("tag") == "_MTTAG") & F.col("record_xref").startswith("@I")
    ).select("tree_id", F.col("record_xref").alias("person_id"), F.col("value").alias("tag_id"), "line_no")


def media_objects(h: DataFrame) -> DataFrame:
    recs = h.where(F.col("record_xref").startswith("@O"))
    obj = recs.where((F.col("level") == 0) & (F.col("tag") == "OBJE")).select("tree_id", "record_xref").distinct()
    tags_ = ["TYPE", "_MTYPE", "TITL", "DATE", "_DSCR", "_OID", "_CREA"]
    names = ["type", "media_type", "title", "date_raw", "description", "object_ref", "created"]
    attrs = recs.where(F.col("level") == 1).groupBy("tree_id", "record_xref").agg(
        *[greatest_of(t, "value").alias(n) for t, n in zip(tags_, names)]
    )
    return obj.join(attrs, ["tree_id", "record_xref"], "left").select(
        "tree_id", F.col("record_xref").alias("media_id"), *names
    )


def media_links(h: DataFrame, ev: DataFrame) -> DataFrame:
    obje = h.where(
        (F.col("tag") == "OBJE") & F.col("level").between(1, 3) & F.col("record_xref").startswith("@I")
    ).select(
        "tree_id", "file_id", F.col("record_xref").alias("person_id"), F.col("value").alias("media_id"), "line_no",
        "citation_root_line_no", "event_line_no", "blocked",
    )
    linked = (
        F.when(F.col("citation_root_line_no").isNotNull(), "source_citation")
        .when(F.col("event_line_no").isNotNull() & ~F.col("blocked"), "event")
        .otherwise("person")
    )
    obje = obje.withColumn("linked_to", linked)
    evs = ev.select("file_id", F.col("line_no").alias("event_line_no"), "event_id")
    srcs = h.where(F.col("tag") == "SOUR").select("file_id", F.col("line_no").alias("citation_root_line_no"), F.col("value").alias("_sx"))
    out = obje.join(evs, ["file_id", "event_line_no"], "left").join(srcs, ["file_id", "citation_root_line_no"], "left")
    return out.select(
        "tree_id", "person_id", "media_id", "line_no", "linked_to",
        F.when(F.col("linked_to") == "event", F.col("event_id")).alias("event_id"),
        F.when(F.col("linked_to") == "source_citation", F.col("_sx")).alias("source_xref"),
    )
