"""Signals, scores and calibration reports: each checked against its definition recomputed in Python.

These outputs have no single fixed form, so the tests restate what every
report must satisfy (ranges, counts, ranks, limits) and recompute the numbers
from the rows the report is built on.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from kinfold.plans import queries


@pytest.fixture(scope="module")
def folder(request):
    return request.getfixturevalue("sf001")


def _rows(df):
    return [r.asDict() for r in df.collect()]


def test_scores_sum_applicable_and_fired_weights(spark, folder):
    app = _rows(queries.signal_applicability(spark, folder))
    assert app
    sums = defaultdict(lambda: Counter())
    for r in app:
        if r["applicable"] and r["dimension"] in ("completeness", "evidence") and r["base_score"] > 0:
            k = (r["tree_id"], r["person_id"])
            sums[k][r["dimension"] + "_applicable"] += r["base_score"]
            if r["fired"]:
                sums[k][r["dimension"] + "_fired"] += r["base_score"]
    scores = _rows(queries.score_people(spark, folder))
    assert len({(r["tree_id"], r["person_id"]) for r in scores}) == len(scores)
    for r in scores:
        for s in ("completeness_score", "evidence_score", "overall_score"):
            assert r[s] is None or 0 <= r[s] <= 100
        got = sums[(r["tree_id"], r["person_id"])]
        for c in ("completeness_applicable", "completeness_fired", "evidence_applicable", "evidence_fired"):
            assert (r[c] or 0) == got[c], (r["person_id"], c)


def test_signals_long_agrees_with_the_wide_row(spark, folder):
    wide = {(r["tree_id"], r["person_id"]): r for r in _rows(queries.detect_research_signals(spark, folder))}
    long = _rows(queries.signals_long(spark, folder))
    assert long
    codes = {r["signal_code"] for r in long}
    assert len(codes) == 42
    for r in long:
        assert bool(wide[(r["tree_id"], r["person_id"])]["SIGNAL_" + r["signal_code"]]) == bool(r["fired"])


def test_story_potential_is_a_percent_rank_zeroed_for_written_stories(spark, folder):
    rows = _rows(queries.story_potential(spark, folder))
    by_tree = defaultdict(list)
    for r in rows:
        by_tree[r["tree_id"]].append(r["narrative_fired"])
    for r in rows:
        vals = by_tree[r["tree_id"]]
        n = len(vals)
        below = sum(1 for v in vals if v < r["narrative_fired"])
        rank = 0.0 if n <= 1 else below / (n - 1)
        want = 0 if r["story_written"] else int(round(rank * 100 + 1e-9))
        assert abs(r["story_potential"] - want) <= 1 and 0 <= r["story_potential"] <= 100
        if r["story_ready"]:
            assert not r["story_written"] and r["story_potential"] >= 90


def test_leaderboard_and_actions_respect_their_limits(spark, folder):
    board = _rows(queries.score_leaderboard(spark, folder))
    per_tree = defaultdict(list)
    for r in board:
        per_tree[r["tree_id"]].append(r)
    for rows in per_tree.values():
        ranks = sorted(r["rank"] for r in rows)
        assert ranks == list(range(1, len(rows) + 1)) and len(rows) <= 20
        ordered = sorted(rows, key=lambda r: r["rank"])
        vals = [r["metric_value"] for r in ordered]
        assert vals == sorted(vals)
    actions = _rows(queries.next_best_actions(spark, folder))
    groups = defaultdict(list)
    for r in actions:
        groups[(r["tree_id"], r["person_id"], r["intent"])].append(r)
    assert groups and all(len(v) <= 3 for v in groups.values())
    for v in groups.values():
        v.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in v] == list(range(1, len(v) + 1))
        assert all(a["action_score"] >= b["action_score"] for a, b in zip(v, v[1:]))


def test_calibration_reports_add_up(spark, folder):
    scores = _rows(queries.score_people(spark, folder))
    hist = _rows(queries.score_histogram(spark, folder))
    totals = defaultdict(int)
    pct = defaultdict(float)
    for r in hist:
        totals[(r["tree_id"], r["dimension"])] += r["people"]
        pct[(r["tree_id"], r["dimension"])] += r["pct"]
        assert r["bucket"] % 10 == 0
    assert all(abs(p - 100.0) < 0.5 for p in pct.values())
    n_overall = Counter(r["tree_id"] for r in scores if r["overall_score"] is not None)
    for (tree, dim), n in totals.items():
        if dim == "overall_score":
            assert n == n_overall[tree]

    cross = _rows(queries.score_crosstab(spark, folder))
    n_both = Counter(r["tree_id"] for r in scores
                     if r["completeness_score"] is not None and r["evidence_score"] is not None)
    for cuts in {r["cuts"] for r in cross}:
        got = Counter()
        for r in cross:
            if r["cuts"] == cuts:
                got[r["tree_id"]] += r["people"]
        assert got == n_both, cuts

    dist = _rows(queries.score_distribution(spark, folder))
    for r in dist:
        assert r["min"] <= r["p10"] <= r["p25"] <= r["p50"] <= r["p75"] <= r["p90"] <= r["max"]

    sweep = _rows(queries.threshold_sweep(spark, folder))
    by_tree = defaultdict(list)
    for r in sweep:
        by_tree[(r["tree_id"], r["metric"])].append(r)
    for rows in by_tree.values():
        rows.sort(key=lambda r: r["threshold"])
        assert all(a["people"] >= b["people"] for a, b in zip(rows, rows[1:]))
        assert all(r["direct_ancestors"] <= r["people"] for r in rows)

    app = _rows(queries.signal_applicability(spark, folder))
    want = defaultdict(Counter)
    for r in app:
        k = (r["tree_id"], r["signal_code"])
        want[k]["people"] += 1
        want[k]["fired"] += bool(r["fired"])
        want[k]["applicable"] += bool(r["applicable"])
    rates = _rows(queries.signal_fire_rates(spark, folder))
    assert rates
    for r in rates:
        w = want[(r["tree_id"], r["signal_code"])]
        assert (r["people"], r["fired"], r["applicable"]) == (w["people"], w["fired"], w["applicable"])
        assert (r["warning"] == "never fires") == (r["fired"] == 0)


def test_place_key_estimate_is_within_five_percent(spark, folder):
    exact = Counter()
    seen = set()
    for r in queries.normalise_places(spark, folder).collect():
        if r.place_key is not None and (r.tree_id, r.place_key) not in seen:
            seen.add((r.tree_id, r.place_key))
            exact[r.tree_id] += 1
    approx = {r.tree_id: r.distinct_keys_approx for r in queries.place_variant_count_approx(spark, folder).collect()}
    for tree, n in exact.items():
        assert abs(approx[tree] - n) <= max(1, 0.05 * n), tree
