"""Calibration and data-quality reports over signals and scores.

Distributions use exact `percentile` (interpolated) where the population of a
tree is the unit, and `percentile_approx` for very large populations; threshold
sweeps pre-aggregate to one row per (tree, value) before expanding thresholds,
so the sweep never touches person rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinfold.operators.scoring import rules_of, weight_of

SCORE_DIMENSIONS = ["completeness_score", "evidence_score", "overall_score", "story_potential"]

# Fire-rate warning limits (percent of people) by signal; zero fires always warn.
FIRE_RATE_LIMITS = {
    "NO_RESIDENCE": 70.0,
    "LOW_EVIDENCE_DENSITY": 95.0,
    "NO_DOCUMENTS_AT_ALL": 20.0,
    "DOCS_NOT_TRANSCRIBED": 20.0,
    "FACT_CONFLICT": 20.0,
    "TRANSCRIPT_ONLY_FACTS": 20.0,
    "UNCOVERED_SOURCES": 20.0,
}


def signal_fire_rates(long: DataFrame, limits: dict[str, float] = FIRE_RATE_LIMITS) -> DataFrame:
    """Share of people firing each signal per tree, with a warning above its limit or at zero."""
    g = long.groupBy("tree_id", "signal_code").agg(
        F.count(F.lit(1)).alias("people"), F.count_if("fired").alias("fired"),
        F.count_if("applicable").alias("applicable"),
    )
    pct = F.round(F.col("fired") * 100.0 / F.col("people"), 2)
    lim = F.create_map(*[x for k, v in limits.items() for x in (F.lit(k), F.lit(v))])[F.col("signal_code")]
    flag = F.when(F.col("fired") == 0, "never fires").when(lim.isNotNull() & (pct > lim), "above limit")
    return g.select("tree_id", "signal_code", "people", "fired", "applicable", pct.alias("fire_pct"),
                    lim.alias("limit_pct"), flag.alias("warning"))


def _long_scores(scores: DataFrame) -> DataFrame:
    return scores.select("tree_id", F.inline(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(d).cast("double").alias("value")) for d in SCORE_DIMENSIONS
    ]))).where(F.col("value").isNotNull())


def score_distribution(scores: DataFrame) -> DataFrame:
    x = _long_scores(scores)
    qs = [0.1, 0.25, 0.5, 0.75, 0.9]
    return x.groupBy("tree_id", "dimension").agg(
        F.min("value").alias("min"),
        *[F.percentile("value", q).alias(f"p{int(q * 100)}") for q in qs],
        F.max("value").alias("max"), F.round(F.avg("value"), 2).alias("mean"), F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("value") == 0).alias("at_0"), F.count_if(F.col("value") == 100).alias("at_100"),
    )


def score_distribution_approx(scores: DataFrame, accuracy: int = 10000) -> DataFrame:
    x = _long_scores(scores)
    qs = [0.1, 0.25, 0.5, 0.75, 0.9]
    pa = F.percentile_approx("value", qs, accuracy)
    g = x.groupBy("tree_id", "dimension").agg(pa.alias("_p"), F.count(F.lit(1)).alias("n"))
    return g.select("tree_id", "dimension", *[F.col("_p")[i].alias(f"p{int(q * 100)}") for i, q in enumerate(qs)], "n")


def score_histogram(scores: DataFrame, width: int = 10) -> DataFrame:
    x = _long_scores(scores).withColumn("bucket", (F.floor(F.col("value") / width) * width).cast("int"))
    g = x.groupBy("tree_id", "dimension", "bucket").agg(F.count(F.lit(1)).alias("people"))
    w = Window.partitionBy("tree_id", "dimension")
    return g.withColumn("pct", F.round(F.col("people") * 100.0 / F.sum("people").over(w), 2))


def signal_contribution(rates: DataFrame, weights: DataFrame, cat_weights: DataFrame) -> DataFrame:
    """Base score x category weight x fire rate, for positive weights."""
    w = weights.where(F.col("base_score") > 0).select("signal_code", "category", "intent", "base_score")
    x = rates.join(F.broadcast(w), "signal_code").join(F.broadcast(cat_weights), ["intent", "category"], "left")
    return x.select(
        "tree_id", "signal_code", "intent", "category", "base_score", F.col("weight").alias("category_weight"),
        "fire_pct",
        F.round(F.col("base_score") * F.coalesce("weight", F.lit(1.0)) * F.col("fire_pct") / 100, 2).alias(
            "contribution"),
    )


def score_crosstab(scores: DataFrame, cuts: str = "fixed") -> DataFrame:
    """Three-by-three counts of completeness against evidence bands (fixed 34/67 or per-tree tertiles)."""
    x = scores.where(F.col("completeness_score").isNotNull() & F.col("evidence_score").isNotNull())
    if cuts == "fixed":
        def band(c):
            return F.when(F.col(c) < 34, "low").when(F.col(c) < 67, "mid").otherwise("high")
        x = x.withColumn("completeness_band", band("completeness_score")).withColumn("evidence_band",
                                                                                   band("evidence_score"))
    else:
        risk_c = 100 - F.col("completeness_score")
        risk_e = 100 - F.col("evidence_score")
        t = x.groupBy("tree_id").agg(
            F.percentile(risk_c, 0.33).alias("_c33"), F.percentile(risk_c, 0.67).alias("_c67"),
            F.percentile(risk_e, 0.33).alias("_e33"), F.percentile(risk_e, 0.67).alias("_e67"),
        )
        x = x.join(t, "tree_id")
        x = x.withColumn("completeness_band", F.when(risk_c <= F.col("_c33"), "low").when(
            risk_c <= F.col("_c67"), "mid").otherwise("high")).withColumn(
            "evidence_band", F.when(risk_e <= F.col("_e33"), "low").when(risk_e <= F.col("_e67"), "mid").otherwise("high"))
    g = x.groupBy("tree_id", "completeness_band", "evidence_band").agg(F.count(F.lit(1)).alias("people"))
    w = Window.partitionBy("tree_id")
    return g.withColumn("pct", F.round(F.col("people") * 100.0 / F.sum("people").over(w), 2)).withColumn(
        "cuts", F.lit(cuts))


def threshold_sweep(ws: DataFrame, metric: str = "weighted_story", start: int = 60, stop: int = 100,
                    step: int = 1) -> DataFrame:
    """Per cut: unwritten people at or above it, direct ancestors among them and branches they span."""
    x = ws.where(~F.col("story_written") & F.col(metric).isNotNull())
    pre = x.groupBy("tree_id", F.col(metric).alias("value"), "branch_id").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("proximity") == 0).alias("_d"))
    cuts = F.explode(F.sequence(F.lit(start), F.lit(stop), F.lit(step))).alias("threshold")
    t = pre.select("*", cuts).where(F.col("value") >= F.col("threshold"))
    by_branch = t.groupBy("tree_id", "threshold", "branch_id").agg(F.sum("_n").alias("_bn"), F.sum("_d").alias("_bd"))
    g = by_branch.groupBy("tree_id", "threshold").agg(
        F.sum("_bn").alias("people"), F.sum("_bd").alias("direct_ancestors"),
        F.count_distinct("branch_id").alias("branches"),
        F.array_join(F.array_sort(F.collect_list(F.when(F.col("branch_id").isNotNull(),
                                                        F.concat_ws("=", "branch_id", F.col("_bn").cast("string"))))),
                     ", ").alias("per_branch"),
    )
    return g.withColumn("metric", F.lit(metric))


def quality_checks(places: DataFrame, canon_assign: DataFrame, settings: DataFrame, scores: DataFrame, wide: DataFrame) -> DataFrame:
    """One report of data invariants: each check with its count of violations.

    `fired_within_applicable` counts people whose fired signals, whether or not they apply, weigh more than all that do;
    `rule_has_weight` counts signals of the users' own rule tables without a base score or a category weight.
    """
    by_dimension = [[rule for rule in rules_of(dimension=name) if rule[3] > 0] for name in ("completeness", "evidence")]
    above = [weight_of(rules, "SIGNAL") > weight_of(rules, "APPLIES") for rules in by_dimension]
    rules = settings.select("tree_id", F.inline("signals")).where(F.col("signal_code").isNotNull())
    checks = [
        ("place_fields_set", places.where(F.col("display").isNull() | F.col("level").isNull()
                                          | (F.col("place_key").isNull() & (F.col("token_count") > 0)))),
        ("variant_has_canonical", canon_assign.where(F.col("place_key").isNotNull() & F.col("canonical_id").isNull())),
        ("fired_within_applicable", wide.where(above[0] | above[1])),
        ("rule_has_weight", rules.where(F.col("base_score").isNull() | F.col("category_weight").isNull())),
        ("scores_present", scores.where(F.col("overall_score").isNull())),
        ("military_signals_exclusive", wide.where(F.col("SIGNAL_CONFIRMED_MILITARY")
                                                  & F.col("SIGNAL_UNCONFIRMED_MILITARY"))),
    ]
    out = None
    for name, df in checks:
        row = df.agg(F.count(F.lit(1)).alias("violations")).select(F.lit(name).alias("check"), "violations")
        out = row if out is None else out.unionByName(row)
    return out.withColumn("passed", F.col("violations") == 0)
