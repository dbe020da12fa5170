"""The user's own settings of a tree: document categories of source titles, and checks of the scoring rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def source_categories(settings: DataFrame, sources: DataFrame, event_citations: DataFrame, person_citations: DataFrame) -> DataFrame:
    """Each distinct source title of a tree with the category that the user's title table gives it, else OTHER.

    Titles must be equal exactly.  Citations are counted per source before titles are grouped, so that a
    title with very many citations costs no more than others.
    """
    entries = settings.select("tree_id", F.inline("source_titles")).where(F.col("source_title").isNotNull() & F.col("category").isNotNull())
    table = entries.groupBy("tree_id", F.col("source_title").alias("title")).agg(F.min("category").alias("category"))
    cited = event_citations.select("tree_id", "source_xref").unionByName(person_citations.select("tree_id", "source_xref"))
    cited = cited.groupBy("tree_id", "source_xref").agg(F.count("*").alias("citations"))
    titles = sources.select("tree_id", "source_xref", "title").join(cited, ["tree_id", "source_xref"], "left").groupBy("tree_id", "title").agg(
        F.count("*").alias("sources"), F.coalesce(F.sum("citations"), F.lit(0)).alias("citations"))
    return titles.join(table, ["tree_id", "title"], "left").select(
        "tree_id", F.col("title").alias("source_title"), F.coalesce("category", F.lit("OTHER")).alias("category"),
        F.col("category").isNotNull().alias("mapped"), "sources", "citations")


def rule_table_checks(settings: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Faults in the user's scoring rules: actions that don't exist, and category weights that don't add up to 1."""
    named = F.filter("signals", lambda s: s.signal_code.isNotNull() & s.intent.isNotNull())
    codes = F.coalesce(F.transform("research_actions", lambda a: a.action_code), F.array().cast("array<string>"))
    rules = settings.select("tree_id", codes.alias("codes"), F.inline(named))
    unknown = rules.select("tree_id", "intent", "signal_code", F.explode(F.array_except("actions", "codes")).alias("action_code"))
    unknown = unknown.where(F.col("action_code").isNotNull()).distinct()
    pair = F.when(F.col("category").isNotNull() & F.col("category_weight").isNotNull(), F.struct("category", "category_weight"))
    pairs = F.sort_array(F.collect_set(pair))
    total = F.aggregate(pairs, F.lit(0.0), lambda total, p: total + p.category_weight)
    sums = rules.groupBy("tree_id", "intent").agg(total.alias("weight_sum")).where(F.abs(F.col("weight_sum") - 1) > tolerance)
    none = F.lit(None)
    return unknown.select("tree_id", F.lit("unknown_action").alias("fault"), "intent", "signal_code", "action_code", none.cast("double").alias("weight_sum")).unionByName(
        sums.select("tree_id", F.lit("weight_sum").alias("fault"), "intent", none.cast("string").alias("signal_code"), none.cast("string").alias("action_code"), "weight_sum"))
