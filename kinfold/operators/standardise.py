"""Date and place standardisation, written as column expressions (no per-row Python).

Dates become closed intervals with a type, precision and confidence.  Places
become a per-tree dimension of distinct raw strings with a display form, a
match key, tokens, a country and a level; only Unicode NFKD needs Python, and
it runs as a vectorised pandas UDF over the distinct strings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from kinfold.functions import udfs
from kinfold.functions.columns import sha256_hex

# Month names accepted in dates: three-letter and full English names.
MONTHS = {
    "JAN": 1, "FEB": 2, "MAR": 3, "APR": 4, "MAY": 5, "JUN": 6,
    "JUL": 7, "AUG": 8, "SEP": 9, "OCT": 10, "NOV": 11, "DEC": 12,
    "JANUARY": 1, "FEBRUARY": 2, "MARCH": 3, "APRIL": 4, "JUNE": 6, "JULY": 7,
    "AUGUST": 8, "SEPTEMBER": 9, "OCTOBER": 10, "NOVEMBER": 11, "DECEMBER": 12,
}
DATE_PREFIXES = ["ABT", "EST", "CAL", "BEF", "AFT"]
OPEN_START = "0001-01-01"
OPEN_END = "9999-12-31"

RANGE_PATTERN = r"^(?:BET (?=.+ AND )|FROM (?=.+ TO ))(.+) (?:AND|TO) (.+)$"
PREFIX_PATTERN = r"^(ABT|EST|CAL|BEF|AFT) (.*)$"
DAY_PATTERN = r"^([0-9]{1,2}) ([A-Z]+) ([0-9]{4})$"
MONTH_PATTERN = r"^([A-Z]+) ([0-9]{4})$"
YEAR_PATTERN = r"^([0-9]{4})$"


def _month_number(name: Column) -> Column:
    m = F.create_map(*[x for k, v in MONTHS.items() for x in (F.lit(k), F.lit(v))])
    return m[name]


def _simple_span(s: Column) -> Column:
    """Parse 'd MON yyyy', 'MON yyyy' or 'yyyy' into struct(start, end, precision); NULL fields if unreadable."""
    day_y = F.regexp_extract(s, DAY_PATTERN, 3).try_cast("int")
    day_m = _month_number(F.regexp_extract(s, DAY_PATTERN, 2))
    day_d = F.regexp_extract(s, DAY_PATTERN, 1).try_cast("int")
    day = F.try_to_date(F.format_string("%04d-%02d-%02d", day_y, day_m, day_d), "yyyy-MM-dd")
    mon_y = F.regexp_extract(s, MONTH_PATTERN, 2).try_cast("int")
    mon_m = _month_number(F.regexp_extract(s, MONTH_PATTERN, 1))
    mon_start = F.try_to_date(F.format_string("%04d-%02d-01", mon_y, mon_m), "yyyy-MM-dd")
    yr = F.regexp_extract(s, YEAR_PATTERN, 1).try_cast("int")
    yr_start = F.try_to_date(F.format_string("%04d-01-01", yr), "yyyy-MM-dd")
    yr_end = F.try_to_date(F.format_string("%04d-12-31", yr), "yyyy-MM-dd")
    is_day = s.rlike(DAY_PATTERN) & day_m.isNotNull()
    is_mon = s.rlike(MONTH_PATTERN) & mon_m.isNotNull()
    is_yr = s.rlike(YEAR_PATTERN)
    start = F.when(is_day, day).when(is_mon, mon_start).when(is_yr, yr_start)
    end = F.when(is_day, day).when(is_mon, F.last_day(mon_start)).when(is_yr, yr_end)
    precision = F.when(start.isNull(), F.lit(None)).when(is_day, "DAY").when(is_mon, "MONTH").when(is_yr, "YEAR")
    return F.struct(start.alias("start"), end.alias("end"), precision.alias("precision"))


def parse_dates(ev: DataFrame) -> DataFrame:
    """Interval table for every event with a date: type, start, end, precision, confidence."""
    x = ev.where(F.col("date_raw").isNotNull()).select("tree_id", "event_id", "date_raw")
    clean = F.trim(F.regexp_replace(F.regexp_replace(F.upper(F.col("date_raw")), r"\.", ""), r"\s+", " "))
    x = x.withColumn("_c", clean)
    is_range = F.col("_c").rlike(RANGE_PATTERN)
    prefix = F.nullif(F.regexp_extract("_c", PREFIX_PATTERN, 1), F.lit(""))
    body = F.when(prefix.isNotNull(), F.regexp_extract("_c", PREFIX_PATTERN, 2)).otherwise(F.col("_c"))
    # Spans are read in an array: Spark would put a plain struct's whole expression wherever one of its fields is used.
    written = F.when(is_range, F.array(F.regexp_extract("_c", RANGE_PATTERN, 1), F.regexp_extract("_c", RANGE_PATTERN, 2))).otherwise(
        F.array(body))
    x = x.withColumn("_is_range", is_range).withColumn(
        "_type", F.when(is_range, "RANGE").otherwise(F.coalesce(prefix, F.lit("EXACT")))
    ).withColumn("_spans", F.transform(written, _simple_span))
    s = F.get("_spans", 0)
    ok = s.start.isNotNull()
    t = F.col("_type")
    y = F.year(s.start)
    # ABT widening: a year by one year each way; a month by one month, clamped to its calendar year.
    def ymd(year: Column, md: str) -> Column:
        return F.try_to_date(F.format_string(f"%04d-{md}", year), "yyyy-MM-dd")

    abt_start = (
        F.when(s.precision == "YEAR", ymd(y - 1, "01-01"))
        .when(s.precision == "MONTH", F.greatest(F.add_months(s.start, -1), ymd(y, "01-01")))
        .otherwise(s.start)
    )
    abt_end = (
        F.when(s.precision == "YEAR", ymd(y + 1, "12-31"))
        .when(s.precision == "MONTH", F.least(F.last_day(F.add_months(s.start, 1)), ymd(y, "12-31")))
        .otherwise(s.end)
    )
    single_start = (
        F.when(~ok, F.lit(None).cast("date"))
        .when(t == "BEF", F.lit(OPEN_START).cast("date"))
        .when(t == "ABT", abt_start)
        .otherwise(s.start)
    )
    single_end = (
        F.when(~ok, F.lit(None).cast("date"))
        .when(t == "AFT", F.lit(OPEN_END).cast("date"))
        .when(t == "ABT", abt_end)
        .otherwise(s.end)
    )
    a, b = F.get("_spans", 0), F.get("_spans", 1)
    start = F.when(F.col("_is_range"), a.start).otherwise(single_start)
    end = F.when(F.col("_is_range"), b.end).otherwise(single_end)
    precision = F.when(F.col("_is_range"), F.lit("RANGE")).otherwise(s.precision)
    conf = F.when(F.col("_is_range"), F.when(a.start.isNotNull() & b.end.isNotNull(), "HIGH").otherwise("LOW")).otherwise(
        F.when(ok, "HIGH").otherwise("LOW")
    )
    return x.select(
        "tree_id", "event_id", "date_raw", F.col("_type").alias("date_type"), start.alias("date_start"),
        end.alias("date_end"), precision.alias("precision"), conf.alias("confidence"),
    )


# Country aliases looked up on the last place token (case-insensitive), with the country they name.
COUNTRY_ALIASES = {
    "england": "England",
    "scotland": "Scotland",
    "wales": "Wales",
    "ireland": "Ireland",
    "eire": "Ireland",
    "uk": "United Kingdom",
    "u.k.": "United Kingdom",
    "united kingdom": "United Kingdom",
    "usa": "United States",
    "united states": "United States",
    "canada": "Canada",
    "australia": "Australia",
}
# Whole-token abbreviations expanded in place names.
PLACE_ABBREVIATIONS = {"st.": "St", "co.": "County", "nr": "Near"}

_nfkd = F.pandas_udf(udfs.nfkd, StringType())


def _place_parts(raw: Column) -> Column:
    norm = _nfkd(raw)
    collapsed = F.trim(F.regexp_replace(norm, r"\s+", " "))
    commas = F.regexp_replace(collapsed, "[;/]", ",")
    toks = F.filter(F.transform(F.split(commas, ","), lambda t: F.trim(t)), lambda t: t != "")
    abbr = F.create_map(*[x for k, v in PLACE_ABBREVIATIONS.items() for x in (F.lit(k), F.lit(v))])
    return F.transform(toks, lambda t: F.coalesce(abbr[F.lower(t)], t))


def place_key(name: Column) -> Column:
    """The form in which place names are compared: lower case, letters, digits and single spaces only."""
    return F.trim(F.regexp_replace(F.regexp_replace(F.lower(name), r"[^\p{L}\p{N}_\s]", ""), r"\s+", " "))


def country_of(token: Column) -> Column:
    """The country that the last part of a place name stands for, NULL if none."""
    return F.create_map(*[x for k, v in COUNTRY_ALIASES.items() for x in (F.lit(k), F.lit(v))])[F.lower(token)]


def place_variants(ev: DataFrame) -> DataFrame:
    """Distinct raw place strings per tree with display form, key, tokens, country, level and usage."""
    counts = ev.where(F.col("place_raw").isNotNull()).groupBy("tree_id", "place_raw").agg(
        F.count(F.lit(1)).alias("event_count")
    )
    x = counts.withColumn("_tok", _place_parts(F.col("place_raw")))
    display = F.array_join("_tok", ", ")
    n = F.size("_tok")
    country = F.when(n > 0, country_of(F.element_at("_tok", -1)))
    x = x.select(
        "tree_id", sha256_hex("place_raw").alias("variant_id"), "place_raw",
        display.alias("display"), F.when(n > 0, place_key(display)).alias("place_key"),
        n.cast("int").alias("token_count"), country.alias("country"), "event_count",
    )
    level = (
        F.when(F.col("token_count") == 0, "RAW")
        .when(F.col("country").isNotNull(), "INFERRED")
        .when(F.col("token_count") > 1, "TOKENISED")
        .otherwise("CLEANED")
    )
    return x.withColumn("level", level).select(
        "tree_id", "variant_id", "place_raw", "display", "place_key", "token_count", "country", "level", "event_count"
    )


def event_place_link(ev: DataFrame, variants: DataFrame) -> DataFrame:
    """Each event with the id of its place variant; events without a place skip the join."""
    v = variants.select("tree_id", "place_raw", "variant_id")
    ev = ev.select("tree_id", "event_id", "place_raw")
    placed = ev.where(F.col("place_raw").isNotNull()).join(v, ["tree_id", "place_raw"], "left").select("tree_id", "event_id", "place_raw", "variant_id")
    return placed.unionByName(ev.where(F.col("place_raw").isNull()).withColumn("variant_id", F.lit(None).cast("string")))
