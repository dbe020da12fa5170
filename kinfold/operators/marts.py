"""Person marts: event details, life summary, fact and evidence summaries, timelines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinfold.functions.columns import sha256_hex
from kinfold.operators.entities import NOT_TAKEN_PART_IN, SHARED_EVENTS
from kinfold.operators.standardise import OPEN_END, OPEN_START

# Census years a person is expected to appear in.
CENSUS_YEARS = [1841, 1851, 1861, 1871, 1881, 1891, 1901, 1911, 1921, 1939]


def event_details(ev: DataFrame, dates: DataFrame, variants: DataFrame) -> DataFrame:
    """Each event with parsed date, one point date, its year and the inferred country.

    Events without a place join on a key of their own, which nothing matches, so they spread over all tasks.
    """
    d = dates.select("tree_id", "event_id", "date_type", "date_start", "date_end")
    v = variants.select("tree_id", F.col("place_raw").alias("_place"), F.col("country").alias("country_inferred"))
    no_place = F.concat(F.lit("\0"), "event_id")
    x = ev.join(d, ["tree_id", "event_id"], "left").withColumn("_place", F.coalesce("place_raw", no_place)).join(
        v, ["tree_id", "_place"], "left")
    s, e = F.col("date_start"), F.col("date_end")
    s_open = s.isNull() | (s == F.lit(OPEN_START).cast("date"))
    e_open = e.isNull() | (e == F.lit(OPEN_END).cast("date"))
    mid = F.date_add(s, F.floor(F.datediff(e, s) / 2).cast("int"))
    centred = F.when(s_open, e).when(e_open, s).otherwise(mid)
    t = F.col("date_type")
    point = F.when(t == "BEF", e).when(t.isin("ABT", "RANGE"), centred).otherwise(s)
    return x.select(
        "tree_id", "event_id", "record_xref", "type", "subtype", "value", "place_raw", "date_raw", "date_type",
        point.alias("date_parsed"), F.year(point).alias("year_parsed"), "country_inferred", "sequence",
    )


def _own_events(events: DataFrame) -> DataFrame:
    """Events of people's own records, beside the person (the record's id) as principal."""
    own = F.col("record_xref").startswith("@I") & ~F.col("type").isin(NOT_TAKEN_PART_IN)
    return events.where(own).withColumn("person_id", F.col("record_xref")).withColumn("role", F.lit("principal"))


def _events_by_person(parts: DataFrame, events: DataFrame) -> DataFrame:
    """Events beside everyone who takes part in them, a row for each role.

    Most events are people's own and name the person already, so only the others are joined with `parts`.
    """
    shared = parts.where(F.col("role") != "principal").select("tree_id", "event_id", "person_id", "role").join(
        events.where(F.col("type").isin(SHARED_EVENTS)), ["tree_id", "event_id"])
    return _own_events(events).unionByName(shared)


def person_life(persons: DataFrame, details: DataFrame) -> DataFrame:
    """One row per person: names, and birth and death from their first principal BIRT and DEAT."""
    vit = _own_events(details.where(F.col("type").isin("BIRT", "DEAT")))
    first = vit.groupBy("tree_id", "person_id").agg(
        *[
            F.min(
                F.when(
                    F.col("type") == t,
                    F.struct("sequence", "date_parsed", "year_parsed", "date_type", "place_raw"),
                )
            ).alias(n)
            for t, n in (("BIRT", "_b"), ("DEAT", "_d"))
        ]
    )
    p = persons.select("tree_id", "person_id", "given_name", "surname", "sex").join(
        first, ["tree_id", "person_id"], "left"
    )
    return p.select(
        "tree_id", "person_id", "given_name",
        F.get(F.split(F.trim(F.col("given_name")), r"\s+"), 0).alias("first_name"),
        "surname",
        F.concat_ws(" ", "given_name", "surname").alias("display_name"),
        "sex",
        F.col("_b.date_parsed").alias("birth_date"), F.col("_b.year_parsed").alias("birth_year"),
        F.col("_b.date_type").alias("birth_date_type"), F.col("_b.place_raw").alias("birth_place"),
        F.col("_d.date_parsed").alias("death_date"), F.col("_d.year_parsed").alias("death_year"),
        F.col("_d.date_type").alias("death_date_type"), F.col("_d.place_raw").alias("death_place"),
    )


def _gap_bucket(days: F.Column) -> F.Column:
    return (
        F.when(days.isNull(), "UNKNOWN")
        .when(days == 0, "SAME_DAY")
        .when(days <= 7, "DAYS")
        .when(days <= 30, "WEEKS")
        .when(days <= 365, "MONTHS")
        .when(days <= 3650, "YEARS")
        .otherwise("DECADE_PLUS")
    )


def person_timeline(parts: DataFrame, details: DataFrame, life: DataFrame) -> DataFrame:
    """Every person's events in date order with age, ordinals and gaps since earlier events."""
    d = details.select("tree_id", "event_id", "record_xref", "type", "date_parsed", "year_parsed", "date_type", "value",
                       "place_raw", "country_inferred")
    l_ = life.select("tree_id", "person_id", "birth_date", "birth_date_type")
    # Dealt out by person before the join, so that the windows below find a person's events together.
    x = _events_by_person(parts, d).drop("record_xref").repartition("tree_id", "person_id").join(l_, ["tree_id", "person_id"])
    bd, ed = F.col("birth_date"), F.col("date_parsed")
    open_types = ["BEF", "AFT"]
    before_birthday = (F.month(ed) < F.month(bd)) | ((F.month(ed) == F.month(bd)) & (F.dayofmonth(ed) < F.dayofmonth(bd)))
    age = F.when(
        bd.isNotNull() & ed.isNotNull()
        & ~F.coalesce(F.col("birth_date_type").isin(open_types), F.lit(False))
        & ~F.coalesce(F.col("date_type").isin(open_types), F.lit(False)),
        F.year(ed) - F.year(bd) - F.when(before_birthday, 1).otherwise(0),
    )
    x = x.withColumn("age", age.cast("int")).withColumn("_public_id", sha256_hex("event_id"))
    order = [F.asc_nulls_first("date_parsed"), F.asc("type"), F.asc("_public_id"), F.asc("role")]
    w_same = Window.partitionBy("tree_id", "person_id", "type", "role").orderBy(*order)
    w_any = Window.partitionBy("tree_id", "person_id").orderBy(*order)
    usable = F.when(ed.isNotNull() & ~F.coalesce(F.col("date_type").isin(open_types), F.lit(False)), ed)
    x = x.withColumn("_u", usable)
    x = (
        x.withColumn("ordinal", F.row_number().over(w_same).cast("int"))
        .withColumn("sequence", F.row_number().over(w_any).cast("int"))
        .withColumn("_prev_same", F.lag("_u").over(w_same))
        .withColumn("_prev_any", F.lag("_u").over(w_any))
        .withColumn("_has_prev_same", F.lag(F.lit(1)).over(w_same).isNotNull())
        .withColumn("_has_prev_any", F.lag(F.lit(1)).over(w_any).isNotNull())
    )
    same = F.datediff("_u", "_prev_same").cast("int")
    any_ = F.datediff("_u", "_prev_any").cast("int")
    return x.select(
        "tree_id", "person_id", "event_id", "role", "type", "date_parsed", "age", "ordinal", "sequence",
        same.alias("days_since_same"), _gap_bucket(same).alias("gap_same_bucket"),
        any_.alias("days_since_any"), _gap_bucket(any_).alias("gap_any_bucket"),
        "year_parsed", "date_type", "value", "place_raw", "country_inferred",
    )


def lifespan_context(timeline: DataFrame, life: DataFrame, as_of: dt.date) -> DataFrame:
    dated = timeline.where(F.col("date_parsed").isNotNull())
    g = dated.groupBy("tree_id", "person_id").agg(
        F.min("year_parsed").alias("first_year"), F.max("year_parsed").alias("last_year"),
        F.max("age").alias("max_age"), F.count(F.lit(1)).alias("dated_events"),
    )
    x = g.join(life.select("tree_id", "person_id", "birth_year", "death_year"), ["tree_id", "person_id"], "left")
    end = F.coalesce(F.col("death_year"), F.least(F.col("birth_year") + 80, F.lit(as_of.year)))
    x = x.withColumn("end_year", end.cast("int"))
    return x.select(
        "tree_id", "person_id", "birth_year", "death_year", "first_year", "last_year", "max_age", "dated_events",
        "end_year", (F.col("end_year") - F.col("first_year") + 1).cast("int").alias("span"),
    )


def census_expectation(lifespan: DataFrame, timeline: DataFrame, years: list[int] = CENSUS_YEARS) -> DataFrame:
    yrs = F.array(*[F.lit(y) for y in sorted(years)])
    b, e = F.col("birth_year"), F.col("end_year")
    expected = F.when(b.isNull(), F.array().cast("array<int>")).otherwise(F.filter(yrs, lambda y: (b < y) & (y <= e)))
    present = (
        timeline.where(F.col("type").isin("RESI", "CENS") & F.col("year_parsed").isNotNull())
        .groupBy("tree_id", "person_id").agg(F.collect_set(F.col("year_parsed").cast("int")).alias("_present"))
    )
    x = lifespan.select("tree_id", "person_id", "birth_year", "end_year").withColumn("expected", expected)
    x = x.join(present, ["tree_id", "person_id"], "left")
    missing = F.filter("expected", lambda y: ~F.coalesce(F.array_contains(F.col("_present"), y), F.lit(False)))
    return x.select(
        "tree_id", "person_id", "expected", missing.alias("missing"), F.size(missing).cast("int").alias("missing_count")
    )


def person_evidence_summary(parts: DataFrame, ev: DataFrame, cits: DataFrame) -> DataFrame:
    """Source density per person from the events they take part in and the citations of those events."""
    per_event = cits.groupBy("tree_id", "event_id").agg(
        F.count(F.lit(1)).alias("_cits"), F.collect_set("source_xref").alias("_srcs")
    )
    x = _events_by_person(parts, ev.select("tree_id", "event_id", "record_xref", "type")).drop("record_xref").join(
        per_event, ["tree_id", "event_id"], "left")
    # one row per (person, event): roles can repeat an event for one person
    pe = x.groupBy("tree_id", "person_id", "event_id").agg(
        F.first("type").alias("type"), F.first("_cits").alias("_cits"), F.first("_srcs").alias("_srcs"),
        F.bool_or(F.col("role").isin("father", "mother")).alias("_parent"),
    )
    is_marr = F.col("type") == "MARR"
    is_child = (F.col("type") == "BIRT") & F.col("_parent")
    fam = is_marr | is_child
    g = pe.groupBy("tree_id", "person_id").agg(
        F.count(F.lit(1)).alias("total_facts"),
        F.size(F.array_distinct(F.flatten(F.collect_list(F.coalesce("_srcs", F.array().cast("array<string>")))))).alias(
            "total_sources"
        ),
        F.sum(F.coalesce("_cits", F.lit(0))).alias("_cit_total"),
        F.count_if(is_marr).alias("marriage_events"),
        F.count_if(is_child).alias("child_events"),
        F.count_if(fam & (F.coalesce("_cits", F.lit(0)) > 0)).alias("sourced_family_events"),
    )
    return g.select(
        "tree_id", "person_id", "total_facts", F.col("total_sources").cast("bigint"),
        (F.col("_cit_total") / F.col("total_facts")).cast("double").alias("avg_sources_per_fact"),
        "marriage_events", "child_events", (F.col("marriage_events") + F.col("child_events")).alias("family_events"),
        "sourced_family_events",
    )


def person_fact_summary(timeline: DataFrame, life: DataFrame, rel: DataFrame, fams: DataFrame,
                        dates: DataFrame, years: list[int] = CENSUS_YEARS) -> DataFrame:
    """Per-person counts of marriages, children, parents, occupations, residences, census flags, precisions."""
    prec = dates.select("tree_id", "event_id", "precision")
    t = timeline.join(prec, ["tree_id", "event_id"], "left")
    # One row per (person, event) first, so every "distinct events" count below is a plain sum and the
    # aggregate needs no Expand of the rows per distinct column.
    role = F.col("role")
    pe = t.groupBy("tree_id", "person_id", "event_id").agg(
        F.first("type").alias("type"),
        F.max(role.isin("father", "mother").cast("int")).alias("_parent"),
        F.max((role == "principal").cast("int")).alias("_principal"),
        F.first("value").alias("value"),
        F.first("country_inferred").alias("country_inferred"),
        F.first("year_parsed").alias("year_parsed"),
        F.first("date_parsed").alias("date_parsed"),
        F.first("precision").alias("precision"),
    )
    ty = F.col("type")

    def n_events(cond: Column) -> Column:
        return F.sum(F.when(cond, 1).otherwise(0))

    census_flags = [
        F.max(F.when(ty.isin("RESI", "CENS") & (F.col("year_parsed") == y), 1).otherwise(0)).alias(f"census_{y}")
        for y in years
    ]
    parent_birth = (ty == "BIRT") & (F.col("_parent") == 1)
    # People's events are short rows, partial sums with all their columns long ones, so the events are shuffled.
    g = pe.repartition("tree_id", "person_id").groupBy("tree_id", "person_id").agg(
        n_events(ty == "MARR").alias("num_marriages"),
        n_events(parent_birth).alias("num_child_births"),
        n_events(ty == "_MILT").alias("num_military"),
        F.size(F.collect_set(F.when(ty == "OCCU", F.lower(F.trim("value"))))).alias("num_occupations"),
        n_events(ty.isin("RESI", "CENS")).alias("num_residences"),
        n_events(ty.isin("EMIG", "IMMI")).alias("num_migration"),
        F.size(F.collect_set("country_inferred")).alias("num_countries"),
        n_events(ty.isin("BURI", "CREM")).alias("num_burials"),
        *census_flags,
        F.min(F.when((ty == "BIRT") & (F.col("_principal") == 1), F.struct("date_parsed", "precision"))).getField(
            "precision"
        ).alias("birth_date_precision"),
        F.min(F.when((ty == "DEAT") & (F.col("_principal") == 1), F.struct("date_parsed", "precision"))).getField(
            "precision"
        ).alias("death_date_precision"),
        F.min(F.when(ty == "MARR", F.struct("date_parsed", "precision"))).getField("precision").alias(
            "marriage_date_precision"
        ),
        F.min(F.when(ty == "MARR", F.col("year_parsed"))).alias("earliest_marriage_year"),
        F.sort_array(F.collect_list(F.when(parent_birth, F.col("date_parsed")))).alias("_child_dates"),
    )
    gaps = F.aggregate(
        F.sequence(F.lit(1), F.greatest(F.size("_child_dates") - 1, F.lit(0))),
        F.lit(None).cast("int"),
        lambda acc, i: F.when(
            F.size("_child_dates") > 1,
            F.greatest(acc, F.datediff(F.get("_child_dates", i), F.get("_child_dates", i - 1))),
        ).otherwise(acc),
    )
    g = g.withColumn("max_days_between_child_births", gaps).drop("_child_dates")
    parents = rel.where(F.col("type") == "parent").groupBy("tree_id", F.col("to_id").alias("person_id")).agg(
        F.count_distinct("from_id").alias("num_parents")
    )
    units = (
        fams.select("tree_id", "family_id", F.explode(F.array("husband_id", "wife_id")).alias("person_id"))
        .where(F.col("person_id").isNotNull())
        .groupBy("tree_id", "person_id").agg(F.count_distinct("family_id").alias("num_family_units"))
    )
    base = life.select("tree_id", "person_id", "given_name", "surname", "birth_place", "death_place")
    x = base.join(g, ["tree_id", "person_id"], "left").join(parents, ["tree_id", "person_id"], "left").join(
        units, ["tree_id", "person_id"], "left"
    )
    counts = [
        "num_marriages", "num_child_births", "num_military", "num_occupations", "num_residences", "num_migration",
        "num_countries", "num_burials", "num_parents", "num_family_units",
    ] + [f"census_{y}" for y in years]
    for c in counts:
        x = x.withColumn(c, F.coalesce(F.col(c), F.lit(0)).cast("bigint" if c.startswith("num_") else "int"))
    return x.select(
        "tree_id", "person_id", *counts,
        F.col("given_name").isNotNull().alias("has_given_name"), F.col("surname").isNotNull().alias("has_surname"),
        "birth_date_precision", "death_date_precision", "marriage_date_precision", "birth_place", "death_place",
        "earliest_marriage_year", "max_days_between_child_births",
    )
