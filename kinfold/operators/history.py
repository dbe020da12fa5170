"""Reports over dated snapshots of people's research scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinfold.functions.columns import bounded_broadcast


def snapshot_dates(history: DataFrame) -> DataFrame:
    """Each tree's snapshot dates with the one before."""
    by_tree = Window.partitionBy("tree_id").orderBy("snapshot_date")
    return history.select("tree_id", "snapshot_date").distinct().withColumn("previous_date", F.lag("snapshot_date").over(by_tree))


def score_trends(history: DataFrame) -> DataFrame:
    """People and scores of each branch on each date, and how the same people changed since the tree's date before.

    A person is compared with their own earlier row whatever branch it was in; that row is the one before
    in the person's own order of dates, so the history is read and shuffled once, not joined to itself.
    """
    history = history.dropDuplicates(["tree_id", "person_id", "snapshot_date"]).join(
        bounded_broadcast(snapshot_dates(history)), ["tree_id", "snapshot_date"])
    own = F.lag(F.struct("snapshot_date", "overall_score", "story_written")).over(
        Window.partitionBy("tree_id", "person_id").orderBy("snapshot_date"))
    people = history.withColumn("own", own).withColumn("before", F.when(F.col("own.snapshot_date") == F.col("previous_date"), F.col("own")))

    def since(condition: Column) -> Column:
        return F.when(F.first("previous_date").isNotNull(), F.count_if(condition))

    written = F.coalesce("story_written", F.lit(False)) & ~F.coalesce("before.story_written", F.lit(False))
    return people.groupBy("tree_id", "branch_id", "snapshot_date").agg(
        F.first("previous_date").alias("previous_date"), F.count("*").alias("people"),
        *(F.avg(f"{name}_score").alias(f"mean_{name}") for name in ("completeness", "evidence", "overall")),
        F.avg(F.col("overall_score") - F.col("before.overall_score")).alias("overall_change"),
        since(F.col("before").isNull()).alias("joined"), since(written).alias("newly_written"))


def plan_results(plan: DataFrame, history: DataFrame) -> DataFrame:
    """What each week of the research plan did for its branch: mean score changes and newly written stories.

    People count by their branch at the last snapshot up to the week's start and are compared with the first
    snapshot at least seven days after it.  Weeks that share branch and dates are worked out once.
    """
    history = history.dropDuplicates(["tree_id", "person_id", "snapshot_date"])
    dates = history.groupBy("tree_id").agg(F.collect_set("snapshot_date").alias("dates"))
    start = F.col("week_start")
    weeks = plan.select(
        "tree_id", "week_start", F.coalesce("mode_override", "mode").alias("mode"), F.coalesce("branch_override", "branch_id").alias("branch_id"),
        "skipped").join(dates, "tree_id", "left").withColumns({
            "before_date": F.array_max(F.filter("dates", lambda d: d <= start)),
            "after_date": F.array_min(F.filter("dates", lambda d: d >= F.date_add(start, 7)))}).drop("dates")
    span = ["tree_id", "branch_id", "before_date", "after_date"]
    scores = ["completeness", "evidence", "overall"]
    state = F.struct(*(f"{s}_score" for s in scores), F.coalesce("story_written", F.lit(False)).alias("written"))
    before = history.select("tree_id", "branch_id", "person_id", F.col("snapshot_date").alias("before_date"), state.alias("old"))
    after = history.select("tree_id", "person_id", F.col("snapshot_date").alias("after_date"), state.alias("new"))
    members = before.join(bounded_broadcast(weeks.select(*span).where("before_date IS NOT NULL").distinct()), span[:3])
    results = members.join(after, ["tree_id", "person_id", "after_date"], "left").groupBy(*span).agg(
        F.count("*").alias("people"), *(F.avg(F.col(f"new.{s}_score") - F.col(f"old.{s}_score")).alias(f"{s}_change") for s in scores),
        F.count_if(F.col("new.written") & ~F.col("old.written")).alias("newly_written"))
    same = F.lit(True)
    for name in span:
        same = same & F.col(f"w.{name}").eqNullSafe(F.col(f"r.{name}"))
    has_before, has_both = F.col("w.before_date").isNotNull(), F.col("w.before_date").isNotNull() & F.col("w.after_date").isNotNull()
    return weeks.alias("w").join(results.alias("r"), same, "left").select(
        "w.*", F.when(has_before, F.coalesce("people", F.lit(0))).alias("people"), *(f"{s}_change" for s in scores),
        F.when(has_both, F.coalesce("newly_written", F.lit(0))).alias("newly_written"))
