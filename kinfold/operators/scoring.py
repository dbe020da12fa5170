"""Scores, ranks, worklists and snapshots built from the research signals.

All signals of a person stand in one wide row, where their weights are added up;
everything else is grouped per branch or tree.  The percent rank of
story potential is computed from a per-tree histogram of values instead of a
window over every person of a tree, so no task sorts a whole tree.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kinfold.functions.columns import bounded_broadcast
from kinfold.functions.rules import SIGNALS, category_weights_table, weights_table

KEY = ["tree_id", "person_id"]


def signal_applicability(long: DataFrame, weights: DataFrame) -> DataFrame:
    """Long signals with their weight, category, intent and dimension."""
    w = F.broadcast(weights.select(
        F.regexp_replace("signal_code", "^SIGNAL_", "").alias("signal_code"), "category", "intent", "base_score",
        "dimension",
    ))
    return long.join(w, "signal_code")


def weight_of(rules: list[tuple], *flags: str) -> Column:
    """Base scores of the rules whose flags (SIGNAL_, APPLIES_) all hold for the person, added up."""
    total = F.lit(0).cast("bigint")
    for code, *_, base_score, _, _, _ in rules:
        holds = reduce(and_, (F.col(f"{flag}_{code}") for flag in flags))
        total = total + F.when(holds, base_score).otherwise(0)
    return total


def _fired_codes(rules: list[tuple]) -> Column:
    return F.array_compact(F.array(*(F.when(F.col(f"SIGNAL_{rule[0]}"), F.lit(rule[0])) for rule in sorted(rules))))


def rules_of(**wanted: str) -> list[tuple]:
    """The rules of a category, intent or dimension."""
    place = {"category": 1, "intent": 2, "dimension": 4}
    return [rule for rule in SIGNALS if all(rule[place[name]] == value for name, value in wanted.items())]


def person_scores(wide: DataFrame) -> DataFrame:
    """Completeness and evidence: share of applicable positive weight not fired; overall blends them.

    All signals of a person stand in one row, so the weights are added up there, without a shuffle.
    """
    sums = {}
    for dimension in ("completeness", "evidence"):
        rules = [rule for rule in rules_of(dimension=dimension) if rule[3] > 0]
        sums[f"{dimension}_applicable"] = weight_of(rules, "APPLIES")
        sums[f"{dimension}_fired"] = weight_of(rules, "SIGNAL", "APPLIES")
    sums["narrative_fired"] = weight_of([rule for rule in rules_of(dimension="narrative") if rule[3] > 0], "SIGNAL")
    sums["narrative_signals"] = _fired_codes([rule for rule in rules_of(intent="narrative") if rule[3] > 0])

    def score(dim: str) -> Column:
        a, f = F.col(f"{dim}_applicable"), F.col(f"{dim}_fired")
        return F.when(a > 0, F.round(F.lit(100.0) * (a - f) / a)).cast("int")

    about = ["display_name", "proximity", "depth", "branch_id", "branch_label", "birth_year", "death_year"]
    g = wide.select(*KEY, *(column.alias(name) for name, column in sums.items()), *about,
                    F.coalesce("story_written", F.lit(False)).alias("story_written"))
    g = g.withColumn("completeness_score", score("completeness")).withColumn("evidence_score", score("evidence"))
    g = g.withColumn("overall_raw", 0.4 * F.col("completeness_score") + 0.6 * F.col("evidence_score"))
    g = g.withColumn("overall_score", F.round("overall_raw").cast("int"))
    return g.select(*KEY, *sums, "completeness_score", "evidence_score", "overall_raw", "overall_score", *about, "story_written")


def percent_rank_by_histogram(df: DataFrame, group: list[str], value: str, out: str) -> DataFrame:
    """percent_rank of `value` within `group`: rows strictly below / (n - 1), 0 when n = 1.

    Counts per distinct value are ranked instead of the rows themselves, so a
    tree with millions of people sorts only its few distinct values.
    """
    hist = df.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*group).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    wt = Window.partitionBy(*group)
    hist = hist.select(
        *group, value, F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_below"), F.sum("_n").over(wt).alias("_total")
    )
    rank = F.when(F.col("_total") <= 1, F.lit(0.0)).otherwise(F.col("_below") / (F.col("_total") - 1))
    return df.join(hist.select(*group, value, rank.alias(out)), [*group, value], "left")


def story_potential(scores: DataFrame, ready_potential: int = 90, ready_overall: int = 70) -> DataFrame:
    x = percent_rank_by_histogram(scores, ["tree_id"], "narrative_fired", "_pr")
    pot = F.when(F.col("story_written"), F.lit(0)).otherwise(F.round(F.col("_pr") * 100).cast("int"))
    x = x.withColumn("story_potential", pot)
    ready = ~F.col("story_written") & (F.col("story_potential") >= ready_potential) & (
        F.coalesce("overall_score", F.lit(0)) >= ready_overall)
    return x.withColumn("story_ready", ready).drop("_pr")


def proximity_factor(p: Column) -> Column:
    return F.when(p == 0, 1.0).when(p == 1, 1.25).when(p == 2, 1.5).otherwise(2.0)


def depth_factor(d: Column) -> Column:
    return F.when(d <= 4, 1.0).when(d <= 6, 1.1).when(d <= 8, 1.2).otherwise(1.4)


def weighted_scores(pot: DataFrame) -> DataFrame:
    """Scores scaled by tree position: lower weighted completeness, evidence and overall are more urgent."""
    pf, df_ = proximity_factor(F.col("proximity")), depth_factor(F.col("depth"))
    m = pf * df_
    return pot.select(
        "*",
        pf.alias("proximity_factor"), df_.alias("depth_factor"),
        F.round(F.col("completeness_score") * m, 1).alias("weighted_completeness"),
        F.round(F.col("evidence_score") * m, 1).alias("weighted_evidence"),
        F.round(F.col("overall_raw") * m, 1).alias("weighted_overall"),
        F.round(F.col("story_potential") * (2 - pf) * (2 - df_), 1).alias("weighted_story"),
    )


def branch_scores(ws: DataFrame) -> DataFrame:
    direct = F.col("proximity") == 0
    return ws.where(F.col("branch_id").isNotNull()).groupBy("tree_id", "branch_id").agg(
        F.max("branch_label").alias("branch_label"),
        F.count(F.lit(1)).alias("people"),
        F.round(F.avg("completeness_score")).cast("int").alias("avg_completeness"),
        F.round(F.avg("evidence_score")).cast("int").alias("avg_evidence"),
        F.round(F.avg("overall_score")).cast("int").alias("avg_overall"),
        F.round(F.avg("story_potential")).cast("int").alias("avg_story_potential"),
        F.count_if(F.col("story_written")).alias("stories_written"),
        F.count_if(F.col("story_ready")).alias("stories_ready"),
        F.count_if(direct).alias("direct_ancestors"),
        F.round(F.avg(F.when(direct, F.col("overall_score")))).cast("int").alias("avg_direct_overall"),
        F.min("completeness_score").alias("min_completeness"),
        F.min("evidence_score").alias("min_evidence"),
    )


def _old_multipliers(p: Column, d: Column, depth_values: tuple) -> tuple[Column, Column]:
    pm = F.when(p == 0, 1.5).when(p == 1, 1.25).when(p == 2, 1.0).otherwise(0.8)
    a, b, c = depth_values
    dm = F.when(d <= 4, a).when(d.between(5, 6), b).when(d.between(7, 8), c).otherwise(1.0)
    return pm, dm


def integrity_priority(wide: DataFrame) -> DataFrame:
    """Older integrity priority: capped evidence and completeness sums, blended, times position; higher is urgent."""
    evidence, completeness = (rules_of(intent="integrity", category=name) for name in ("evidence", "completeness"))
    x = wide.select(
        *KEY, "proximity", "depth", weight_of(evidence, "SIGNAL").alias("_ev"), weight_of(completeness, "SIGNAL").alias("_co"),
        F.array_join(_fired_codes(evidence), ", ").alias("evidence_reasons"),
        F.array_join(_fired_codes(completeness), ", ").alias("completeness_reasons"),
    )
    ev, co = F.least(F.lit(100), "_ev"), F.least(F.lit(100), "_co")
    pm, dm = _old_multipliers(F.col("proximity"), F.col("depth"), (1.4, 1.2, 1.1))
    plain = F.round((ev + co) * pm * dm, 2)
    band = F.when(plain >= 80, "high").when(plain >= 60, "moderate").when(plain >= 40, "some").otherwise("low")
    return x.select(
        *KEY, ev.alias("evidence_fragility_score"), co.alias("completeness_risk_score"),
        "evidence_reasons", "completeness_reasons",
        pm.alias("proximity_multiplier"), dm.alias("depth_multiplier"),
        F.round(ev * 0.6 + co * 0.4, 2).alias("integrity_base_score"),
        F.round((ev * 0.6 + co * 0.4) * pm * dm, 2).alias("integrity_priority_score"),
        band.alias("integrity_band"),
    )


def narrative_priority(wide: DataFrame) -> DataFrame:
    """Older narrative priority: capped texture, family and context sums (story written counts -50)."""
    cats = ["texture", "family", "context"]
    x = wide.select(
        *KEY, "proximity", "depth", *(weight_of(rules_of(intent="narrative", category=c), "SIGNAL").alias(f"_{c}") for c in cats),
        F.array_join(_fired_codes(rules_of(intent="narrative")), ", ").alias("narrative_reasons"),
    )
    t, f, c = [F.least(F.lit(100), f"_{k}") for k in cats]
    pm = F.when(F.col("proximity") == 0, 1.5).when(F.col("proximity") == 1, 1.25).when(
        F.col("proximity") == 2, 1.0).otherwise(0.8)
    d = F.col("depth")
    dm = F.when(d <= 4, 1.2).when(d.between(5, 6), 1.1).when(d.between(7, 8), 1.05).otherwise(1.0)
    blend = t * 0.45 + f * 0.30 + c * 0.25
    score = F.round(blend * pm * dm, 2)
    band = F.when(score >= 20, "high").when(score >= 15, "moderate").when(score >= 10, "some").otherwise("low")
    return x.select(
        *KEY, t.alias("texture_score"), f.alias("family_score"), c.alias("context_score"),
        "narrative_reasons",
        pm.alias("proximity_multiplier"), dm.alias("depth_multiplier"),
        F.round(blend, 2).alias("narrative_base_score"), score.alias("narrative_priority_score"),
        band.alias("narrative_band"),
    )


def health_scores(integ: DataFrame, narr: DataFrame, story: DataFrame, ready_at: int = 87) -> DataFrame:
    """Older blended health: 100 - completeness risk, 100 - evidence risk and narrative priority."""
    x = integ.select(*KEY, "completeness_risk_score", "evidence_fragility_score").join(
        narr.select(*KEY, "narrative_priority_score"), KEY, "left").join(
        story.select(*KEY, "story_written"), KEY, "left")
    comp = F.round(100 - F.col("completeness_risk_score")).cast("int")
    evid = F.round(100 - F.col("evidence_fragility_score")).cast("int")
    narr_ = F.round(F.least(F.lit(100.0), F.coalesce("narrative_priority_score", F.lit(0.0)))).cast("int")
    health = F.round(comp * 0.35 + evid * 0.40 + narr_ * 0.25).cast("int")
    written = F.coalesce("story_written", F.lit(False))
    return x.select(
        *KEY, comp.alias("completeness_health"), evid.alias("evidence_health"), narr_.alias("narrative_score"),
        health.alias("health_score"), written.alias("story_written"),
        (~written & (health >= ready_at)).alias("story_ready"),
    )


def next_best_actions(applic: DataFrame, actions: DataFrame, k: int = 3) -> DataFrame:
    """Top k research actions per person and intent, by the weight of the fired signals that each would settle.

    `actions` has action_code, effort and signals (an array of signal codes); ties go to the least effort.
    """
    settles = actions.select("action_code", "effort", F.explode(F.array_distinct("signals")).alias("signal_code"))
    fired = applic.where(F.col("fired") & F.col("applicable")).select(*KEY, "signal_code", "intent", "base_score")
    g = fired.join(settles, "signal_code").groupBy(*KEY, "intent", "action_code", "effort").agg(
        F.sum("base_score").alias("action_score"), F.sort_array(F.collect_set("signal_code")).alias("signals")
    ).where(F.col("action_score") > 0)
    w = Window.partitionBy(*KEY, "intent").orderBy(F.desc("action_score"), F.asc("effort"), F.asc("action_code"))
    return g.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        *KEY, "intent", "rank", "action_code", "action_score", "effort", "signals"
    )


LEADERBOARD_METRICS = {
    "weakest": ("weighted_overall", "asc"),
    "completeness": ("weighted_completeness", "asc"),
    "evidence": ("weighted_evidence", "asc"),
    "story": ("weighted_story", "desc"),
}


def score_leaderboard(ws: DataFrame, metric: str = "weighted_overall", direction: str = "asc", k: int = 20,
                      unwritten_only: bool = False) -> DataFrame:
    """Top k people per tree by a score and direction, with their fired narrative signals."""
    x = ws.where(F.col(metric).isNotNull())
    if unwritten_only:
        x = x.where(~F.col("story_written"))
    order = F.asc(metric) if direction == "asc" else F.desc(metric)
    w = Window.partitionBy("tree_id").orderBy(order, F.asc("person_id"))
    return x.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "tree_id", "rank", "person_id", "display_name", "branch_label", "proximity", "depth", "completeness_score",
        "evidence_score", "overall_score", "story_potential", F.col(metric).alias("metric_value"),
        F.array_join("narrative_signals", ", ").alias("narrative_signals"),
    )


def story_progress(ws: DataFrame, goal: int = 50) -> DataFrame:
    g = ws.groupBy("tree_id").agg(
        F.count_if(F.col("story_written")).alias("written"),
        F.count_if(F.col("story_ready")).alias("ready"),
        F.count(F.lit(1)).alias("people"),
    )
    return g.select("tree_id", "written", "ready", F.lit(goal).alias("goal"),
                    F.greatest(F.lit(goal) - F.col("written"), F.lit(0)).alias("remaining"), "people")


#: What people are ranked by in a week of each kind, and whether the lowest or the highest come first.
MODE_METRIC = {
    "housekeeping": ("weighted_evidence", "asc"),
    "tree_building": ("weighted_completeness", "asc"),
    "dna": ("weighted_overall", "asc"),
    "story_writing": ("weighted_story", "desc"),
}


def _this_sunday(day: dt.date) -> dt.date:
    return day - dt.timedelta(days=(day.weekday() + 1) % 7)


def default_week_plan(branches: DataFrame, as_of: dt.date, weeks: int = 4) -> DataFrame:
    """A plan for trees whose owner keeps none: weeks from this Sunday, modes in turn, branches in turn."""
    b = branches.select("tree_id", "branch_id").distinct()
    w = Window.partitionBy("tree_id").orderBy("branch_id")
    b = b.withColumn("_i", F.row_number().over(w) - 1).withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("tree_id")))
    wk = F.explode(F.sequence(F.lit(0), F.lit(weeks - 1))).alias("week_index")
    plan = b.select("tree_id", "branch_id", "_i", "_n", wk).where(F.col("week_index") % F.col("_n") == F.col("_i"))
    modes = F.array(*[F.lit(m) for m in MODE_METRIC])
    return plan.select(
        "tree_id", F.date_add(F.lit(_this_sunday(as_of)), F.col("week_index") * 7).alias("week_start"),
        F.get(modes, F.col("week_index") % len(MODE_METRIC)).alias("mode"), "branch_id",
    )


def planned_weeks(kept: DataFrame, branches: DataFrame, as_of: dt.date, weeks: int = 4) -> DataFrame:
    """Mode and branch of each tree's next weeks: as its owner planned and changed them, without skipped weeks.

    A skipped week gives way to the one after it.  Trees without any plan get the default one.
    """
    sunday = F.lit(_this_sunday(as_of))
    own = kept.where(~F.coalesce("skipped", F.lit(False)) & (F.col("week_start") >= sunday)).select(
        "tree_id", "week_start", F.coalesce("mode_override", "mode").alias("mode"),
        F.coalesce("branch_override", "branch_id").alias("branch_id")).dropDuplicates(["tree_id", "week_start"])
    unplanned = branches.join(kept.select("tree_id").distinct(), "tree_id", "left_anti")
    ahead = F.row_number().over(Window.partitionBy("tree_id").orderBy("week_start"))
    return own.unionByName(default_week_plan(unplanned, as_of, weeks)).withColumn("_ahead", ahead).where(F.col("_ahead") <= weeks).drop("_ahead")


def weekly_worklist(ws: DataFrame, plan: DataFrame, k: int = 10) -> DataFrame:
    """For each planned week, the top k people of its branch ranked by its mode."""
    x = plan.join(ws, ["tree_id", "branch_id"])
    key = F.lit(None).cast("double")
    for mode, (metric, direction) in MODE_METRIC.items():
        v = F.col(metric) if direction == "asc" else -F.col(metric)
        key = F.when(F.col("mode") == mode, v).otherwise(key)
    x = x.withColumn("_key", key).where(F.col("_key").isNotNull())
    w = Window.partitionBy("tree_id", "week_start").orderBy(F.asc("_key"), F.asc("person_id"))
    return x.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "tree_id", F.col("week_start").alias("week_commencing"), "mode", "branch_id", "branch_label", "rank", "person_id", "display_name",
        "weighted_completeness", "weighted_evidence", "weighted_overall", "weighted_story",
    )


def person_snapshot(ws: DataFrame, snapshot_date: dt.date) -> DataFrame:
    return ws.select(
        F.lit(snapshot_date).alias("snapshot_date"), *KEY, "branch_id", "proximity", "depth", "completeness_score",
        "evidence_score", "overall_score", "story_potential", "weighted_completeness", "weighted_evidence",
        "weighted_overall", "weighted_story", "story_written", "story_ready",
    )


def branch_snapshot(bs: DataFrame, shape: DataFrame, cousins: DataFrame, snapshot_date: dt.date) -> DataFrame:
    x = bs.join(shape.select("tree_id", "branch_id", "fill_pct", "depth_pct"), ["tree_id", "branch_id"], "left").join(
        cousins, ["tree_id", "branch_id"], "left")
    return x.select(F.lit(snapshot_date).alias("snapshot_date"), *[c for c in x.columns])


def latest_snapshots(history: DataFrame, n: int = 2) -> DataFrame:
    """Rows of each tree's n most recent snapshot dates; rows that a repeated run wrote again count once."""
    newest = Window.partitionBy("tree_id").orderBy(F.desc("snapshot_date"))
    dates = history.select("tree_id", "snapshot_date").distinct().withColumn("_newest", F.row_number().over(newest)).where(F.col("_newest") <= n)
    recent = history.join(bounded_broadcast(dates.drop("_newest")), ["tree_id", "snapshot_date"], "left_semi")
    return recent.dropDuplicates([*KEY, "snapshot_date"])


def weights(spark: SparkSession) -> DataFrame:
    return weights_table(spark)


def category_weights(spark: SparkSession) -> DataFrame:
    return category_weights_table(spark)
