"""Review lists, the week plan and score history on small trees made up for the tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from kinfold.functions.rules import SIGNAL_CODES
from kinfold.operators import calibration, changes, history, scoring
from kinfold.plans import jobs, queries
from kinfold.plans.pipeline import Pipeline

SUNDAY = dt.date(2026, 3, 8)


def rows(df) -> Counter:
    return Counter(tuple(row) for row in df.collect())


def test_changes_respect_order_and_repeats(spark):
    day = dt.datetime(2025, 1, 1)
    manifest = [(1, "old", day), (1, "new", day + dt.timedelta(1)), (1, "new", day + dt.timedelta(1)), (1, "oldest", day - dt.timedelta(1)), (2, "alone", day)]
    records = {
        "same": (["INDI", "NAME a"], ["INDI", "NAME a"]), "moved": (["INDI", "x", "y"], ["INDI", "y", "x"]),
        "more": (["INDI", "x"], ["INDI", "x", "x", "z"]), "gone": (["FAM", "x"], []), "fresh": ([], ["SOUR", "x"]), "case": (["INDI", "X"], ["INDI", "x"]),
    }
    lines = []
    for name, both in records.items():
        for file_id, found in zip(("old", "new"), both):
            lines += [(9, file_id, len(lines) * 3, 0 if i == 0 else 1, name if i == 0 else None, *(text.split(" ") + [None])[:2], False, name) for i, text in enumerate(found)]
    lines += [(9, "new", 900, 0, None, "TRLR", None, False, "same"), (9, "new", 901, None, None, None, None, True, "same"), (9, "oldest", 1, 0, "lost", "INDI", None, False, "lost")]
    filled = spark.createDataFrame(lines, "tree_id long, file_id string, line_no long, level int, xref_id string, tag string, value string, malformed boolean, record_xref string")
    got = rows(changes.export_changes(filled, spark.createDataFrame(manifest, "tree_id long, file_id string, synced_at timestamp")))
    assert got == Counter({
        (1, "moved", "INDI", "changed", 0, 0): 1, (1, "more", "INDI", "changed", 2, 0): 1, (1, "gone", "FAM", "removed", 0, 2): 1,
        (1, "fresh", "SOUR", "added", 2, 0): 1, (1, "case", "INDI", "changed", 1, 1): 1,
    })


def test_skips_and_overrides_change_the_worklist(spark):
    def week(n: int, tree_id: int = 1, mode: str = "dna", branch: str = "x", skipped: bool = False, new_mode=None, new_branch=None) -> tuple:
        return SUNDAY + dt.timedelta(7 * n), tree_id, mode, branch, skipped, new_mode, new_branch

    kept = [week(-1), week(0), week(1, skipped=True), week(2, new_mode="story_writing"), week(3, new_branch="y"), week(3, new_branch="y"), week(4), week(5), week(-9, tree_id=3)]
    plan = spark.createDataFrame(kept, "week_start date, tree_id long, mode string, branch_id string, skipped boolean, mode_override string, branch_override string")
    branches = spark.createDataFrame([(1, "x"), (1, "y"), (2, "q"), (3, "r")], "tree_id long, branch_id string")
    weeks = scoring.planned_weeks(plan, branches, SUNDAY + dt.timedelta(3)).cache()
    got = {(r.tree_id, (r.week_start - SUNDAY).days // 7): (r.mode, r.branch_id) for r in weeks.collect()}
    own = {(1, 0): ("dna", "x"), (1, 2): ("story_writing", "x"), (1, 3): ("dna", "y"), (1, 4): ("dna", "x")}
    assert got == own | {(2, i): (mode, "q") for i, mode in enumerate(scoring.MODE_METRIC)}

    people = [(1, "x", "l", "a", "A", 1.0, 1.0, 9.0, 1.0), (1, "x", "l", "b", "B", 1.0, 1.0, 2.0, 8.0), (1, "y", "l", "c", "C", 1.0, 1.0, 5.0, 1.0)]
    scored = spark.createDataFrame(people, "tree_id long, branch_id string, branch_label string, person_id string, display_name string, "
                                   "weighted_completeness double, weighted_evidence double, weighted_overall double, weighted_story double")
    found = {((r.week_commencing - SUNDAY).days // 7, r["rank"]): r.person_id for r in scoring.weekly_worklist(scored, weeks, k=1).collect()}
    assert found == {(0, 1): "b", (2, 1): "b", (3, 1): "c", (4, 1): "b"}


def test_sessions_share_one_history_and_ledger(spark, tiny, tmp_path):
    """Two pipelines stand for two sessions: the second finds what the first left in the state folder."""
    spark.conf.set("spark.kinfold.state.dir", str(tmp_path))
    try:
        first, second = Pipeline(spark, tiny), Pipeline(spark, tiny)
        landed = [jobs.ingest_export(p, p.lasting("ingest_ledger"), p.lasting("landed_lines"), p.run_ts).count() for p in (first, second)]
        entries = spark.read.parquet(first.lasting("ingest_ledger"))
        assert landed[0] == landed[1] > 0 and entries.count() == entries.select("file_id").distinct().count()
        known = first.table("score_history")
        assert jobs.score_history(second, second.lasting("history")).count() == known.count() > 0
        for p, day in ((first, SUNDAY), (second, SUNDAY + dt.timedelta(7)), (second, SUNDAY)):
            jobs.snapshot_scores(Pipeline.of(spark, tiny), p.lasting("history"), day)
        both = jobs.score_history(second, second.lasting("history"))
        assert both.count() == known.count() + 2 * Pipeline.of(spark, tiny).weighted.count()
        recent = scoring.latest_snapshots(both, 2).select("snapshot_date").distinct()
        assert {row.snapshot_date for row in recent.collect()} == {SUNDAY, SUNDAY + dt.timedelta(7)}
        assert Pipeline(spark, tiny + "-other").lasting("history") != first.lasting("history")
    finally:
        spark.conf.unset("spark.kinfold.state.dir")


def test_trends_follow_people_across_branches(spark):
    days = [SUNDAY, SUNDAY + dt.timedelta(7), SUNDAY + dt.timedelta(21)]
    kept = [(days[0], 1, "a", "x", 10.0, None), (days[1], 1, "a", "y", 16.0, True), (days[1], 1, "b", None, 5.0, True), (days[2], 1, "b", None, None, True), (days[2], 1, "a", "y", 20.0, False)]
    table = [(day, tree, person, branch, 1.0, None, score, False, written) for day, tree, person, branch, score, written in [*kept, kept[1]]]
    scores = spark.createDataFrame(table, "snapshot_date date, tree_id long, person_id string, branch_id string, completeness_score double, evidence_score double, "
                                   "overall_score double, story_ready boolean, story_written boolean")
    got = history.score_trends(scores).select("branch_id", "snapshot_date", "previous_date", "people", "mean_overall", "overall_change", "joined", "newly_written")
    assert rows(got) == Counter({
        ("x", days[0], None, 1, 10.0, None, None, None): 1, ("y", days[1], days[0], 1, 16.0, 6.0, 0, 1): 1,
        (None, days[1], days[0], 1, 5.0, None, 1, 1): 1, (None, days[2], days[1], 1, None, None, 0, 0): 1, ("y", days[2], days[1], 1, 20.0, 4.0, 0, 0): 1,
    })


def test_every_quality_check_can_fail(spark):
    places = spark.createDataFrame([("x", "RAW", "x", 1), (None, "RAW", "x", 1), ("x", "RAW", None, 1)], "display string, level string, place_key string, token_count int")
    assigned = spark.createDataFrame([("x", None), ("y", "id"), (None, None)], "place_key string, canonical_id string")
    rule = "signal_code string, intent string, category string, base_score int, category_weight double, actions array<string>"
    settings = spark.createDataFrame([(1, [("A", "i", "c", None, 0.5, None), ("B", "i", "c", 1, None, None), ("C", "i", "c", 1, 0.5, None)]), (2, None)], f"tree_id long, signals array<struct<{rule.replace(' ', ':').replace(',:', ',')}>>")
    scores = spark.createDataFrame([(None,), (3,)], "overall_score int")
    fired = [{"CONFIRMED_MILITARY", "UNCONFIRMED_MILITARY"}, {"NO_BIRTH_RECORDED"}, set()]
    wide = spark.range(3).select(
        *(F.col("id").isin([i for i, codes in enumerate(fired) if code in codes]).alias(f"SIGNAL_{code}") for code in SIGNAL_CODES),
        *(F.lit(code == "CHILD_GAPS").alias(f"APPLIES_{code}") for code in SIGNAL_CODES))
    got = {row.check: (row.violations, row.passed) for row in calibration.quality_checks(places, assigned, settings, scores, wide).collect()}
    assert got == {
        "place_fields_set": (2, False), "variant_has_canonical": (1, False), "fired_within_applicable": (2, False), "rule_has_weight": (2, False),
        "scores_present": (1, False), "military_signals_exclusive": (1, False),
    }
