"""Line parsing, record fill and nesting recovery against a sequential scan written in plain Python.

The Spark versions split files into blocks of line numbers; tiny blocks here
make every block boundary, carry and gap case happen on a few hand-built lines.
"""

from __future__ import annotations

import datetime as dt

import pytest

from kinfold.operators import entities, hierarchy, ingest, standardise

EVENT_TAGS = set(hierarchy.EVENT_TAGS)

# A made-up export: byte-order mark, blank and carriage-return lines, a header with its own SOUR,
# gaps in line numbers, a malformed line, notes with continuations, citations and a missing trailer.
FILE_A = [
    (0, "\ufeff0 HEAD"),
    (1, "1 SOUR SomeApp"),
    (2, "2 VERS 1.0"),
    (4, ""),
    (5, "0 @I1@ INDI"),
    (6, "1 NAME Ada /Quill/\r"),
    (7, "1 BIRT"),
    (8, "2 DATE ABT 1871"),
    (9, "2 SOUR @S1@"),
    (10, "3 PAGE p. 4"),
    (11, "3 NOTE cited"),
    (12, "4 CONC  text"),
    (15, "2 NOTE born at home"),
    (16, "3 CONT second line"),
    (17, "3 CONC  and more"),
    (18, "bad line without level"),
    (19, "1 OBJE @O1@"),
    (20, "2 FORM jpg"),
    (21, "0 @N1@ NOTE a top note"),
    (22, "1 CONT continued"),
    (23, "0 @S1@ SOUR"),
    (24, "1 TITL Parish register"),
    (25, "1 REPO @R1@"),
    (26, "2 NOTE inside repo ref"),
    (27, "0 TRLR"),
]
FILE_B = [
    (3, "0 @I9@ INDI"),
    (7, "1 DEAT"),
    (9, "2 PLAC Eastby"),
    (40, "1 CHR"),
    (41, "2 NOTE broken in two before"),
    (42, "1881 Census of Leeds"),
    (43, "3 CONT and on"),
    (44, "99999 Quite another number"),
    (45, "2 DATE 1871"),
]


@pytest.fixture()
def parsed(spark):
    rows = [("A", n, t) for n, t in FILE_A] + [("B", n, t) for n, t in FILE_B]
    lines = spark.createDataFrame(rows, "file_id string, line_no bigint, text string")
    ts = dt.datetime(2025, 1, 1)
    manifest = spark.createDataFrame(
        [(1, "A", "a.ged", "/a.ged", 10, ts), (1, "A", "A.GED", "/a.ged", 10, ts), (2, "B", "b.ged", "/b.ged", None, ts)],
        "tree_id bigint, file_id string, file_name string, path string, size bigint, synced_at timestamp",
    )
    return ingest.parse_lines(lines, manifest)


def brute_fill(rows):
    out = {}
    for f in sorted({r["file_id"] for r in rows}):
        last = None
        for r in sorted((r for r in rows if r["file_id"] == f), key=lambda r: r["line_no"]):
            if r["xref_id"] is not None:
                last = r["xref_id"]
            out[(f, r["line_no"])] = last
    return out


def brute_hierarchy(rows):
    """Per-record stack walk giving the same context columns as the Spark hierarchy."""
    out = {}
    by_record = {}
    for r in rows:
        if not r["malformed"]:
            by_record.setdefault((r["file_id"], r["record_xref"]), []).append(r)
    for (f, _), recs in by_record.items():
        recs.sort(key=lambda r: r["line_no"])
        parent = {}
        for i, r in enumerate(recs):
            p = None
            for q in reversed(recs[:i]):
                if q["level"] < r["level"]:
                    p = q
                    break
            parent[r["line_no"]] = p
        for r in recs:
            anc = []
            p = parent[r["line_no"]]
            while p is not None:
                anc.append(p)
                p = parent[p["line_no"]]
            ev = r if r["tag"] in EVENT_TAGS else next((a for a in anc if a["tag"] in EVENT_TAGS), None)
            note = r if r["tag"] == "NOTE" else next((a for a in anc if a["tag"] == "NOTE"), None)
            src = next((a for a in anc if a["tag"] == "SOUR"), None)
            kids = [c for c in recs if parent[c["line_no"]] is r and c["tag"] in ("CONC", "CONT")]
            text = r["value"] or ""
            for c in kids:
                text += ("\n" if c["tag"] == "CONT" else "") + (c["value"] or "")
            out[(f, r["line_no"])] = dict(
                parent_line_no=parent[r["line_no"]]["line_no"] if parent[r["line_no"]] else None,
                event_line_no=ev["line_no"] if ev else None,
                event_tag=ev["tag"] if ev else None,
                blocked=any(a["tag"] in ("SOUR", "OBJE", "REPO") for a in anc),
                note_root_line_no=note["line_no"] if note else None,
                source_root_line_no=src["line_no"] if src and src["level"] == 0 else None,
                citation_root_line_no=src["line_no"] if src and src["level"] > 0 else None,
                full_text=text,
                keep=r["tag"] not in ("CONC", "CONT"),
            )
    return out


def test_parse_drops_blank_lines_and_flags_malformed(parsed):
    rows = {(r.file_id, r.line_no): r for r in parsed.collect()}
    assert ("A", 4) not in rows
    assert rows[("A", 0)].tag == "HEAD" and rows[("A", 0)].level == 0
    assert rows[("A", 6)].value == "Ada /Quill/"
    assert rows[("A", 18)].malformed and rows[("A", 18)].tag is None
    assert rows[("A", 21)].xref_id == "@N1@" and rows[("A", 21)].value == "a top note"
    assert rows[("A", 12)].value == " text"
    assert len(rows) == len(FILE_A) - 1 + len(FILE_B)


@pytest.mark.parametrize("block", [1, 2, 3, 7, 1 << 16])
def test_record_fill_matches_sequential_scan(parsed, block):
    filled = ingest.record_fill(parsed, block_lines=block)
    got = {(r.file_id, r.line_no): r.record_xref for r in filled.collect()}
    want = brute_fill([r.asDict() for r in parsed.collect()])
    assert got == want
    assert got[("A", 0)] is None and got[("A", 27)] == "@S1@" and got[("A", 18)] == "@I1@"


@pytest.mark.parametrize("block", [2, 1 << 16])
def test_hierarchy_matches_stack_walk(parsed, block):
    filled = ingest.record_fill(parsed, block_lines=block)
    got = {(r.file_id, r.line_no): r.asDict() for r in hierarchy.enrich_lines(filled).collect()}
    want = brute_hierarchy([r.asDict() for r in filled.collect()])
    assert set(got) == {k for k, v in want.items() if v["keep"]}
    for key, row in got.items():
        w = want[key]
        assert {c: row[c] for c in w if c != "keep"} == {c: w[c] for c in w if c != "keep"}, key
    assert got[("A", 15)]["full_text"] == "born at home\nsecond line and more"
    assert got[("A", 11)]["full_text"] == "cited text"
    assert got[("A", 26)]["blocked"] and got[("A", 10)]["citation_root_line_no"] == 9


# Made-up lines: records that start below level 0 and an id that comes twice.
FILE_C = [(1, "0 HEAD"), (2, "1 NOTE before any record"), (3, "0 @I1@ INDI"), (4, "1 BIRT"), (5, "2 @N1@ NOTE inside"), (6, "3 CONT and on"),
          (8, "0 @I2@ INDI"), (9, "1 NOTE one"), (10, "2 CONT two"), (11, "0 @I1@ INDI"), (12, "1 @N1@ NOTE again"), (13, "2 CONC more")]


@pytest.mark.parametrize("block", [1, 3, 5, 1 << 16])
def test_records_below_level_0_and_repeated_ids_are_nested_alike(spark, block):
    plain = [(n, t) for n, t in FILE_C if "@N1@" not in t]
    rows = [("C", n, t) for n, t in FILE_C] + [("D", n, t) for n, t in plain]
    ts = dt.datetime(2025, 1, 1)
    lines = ingest.parse_lines(
        spark.createDataFrame(rows, "file_id string, line_no bigint, text string"),
        spark.createDataFrame([(i, f, f, f, 1, ts) for i, f in enumerate("CD")],
                              "tree_id bigint, file_id string, file_name string, path string, size bigint, synced_at timestamp"))
    filled = ingest.record_fill(lines, block_lines=block)
    found = [r.asDict() for r in filled.collect()]
    assert {(r["file_id"], r["line_no"]): r["record_xref"] for r in found} == brute_fill(found)
    want = {k: v for k, v in brute_hierarchy(found).items() if v.pop("keep")}
    got = {(r.file_id, r.line_no): r.asDict() for r in hierarchy.enrich_lines(filled).collect()}
    assert {k: {c: r[c] for c in want[k]} for k, r in got.items()} == want


def test_lines_are_shuffled_once_for_records_and_nesting(spark, parsed):
    nested = hierarchy.enrich_lines(ingest.record_fill(parsed.where("file_id = 'A'")))
    plan = nested._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert sum("part#" in line for line in shuffles) == 1
    assert not any("record_xref" in line for line in shuffles)


def test_lines_are_parsed_without_splitting_and_nested_in_one_pass(parsed):
    assert "split(" not in parsed._jdf.queryExecution().optimizedPlan().toString()
    plan = hierarchy.enrich_lines(ingest.record_fill(parsed))._jdf.queryExecution().optimizedPlan().toString()
    nesting = plan.split("FlatMapGroupsInArrow", 1)
    assert len(nesting) == 2 and "Window" not in nesting[0]


def test_events_shuffle_only_the_lines_they_are_made_of(parsed):
    h = hierarchy.enrich_lines(ingest.record_fill(parsed)).join(ingest.manifest_files(parsed.selectExpr(
        "*", "'' AS path", "0L AS size")).select("file_id", "tree_id"), "file_id")
    made = entities.events(h)
    below = made._jdf.queryExecution().optimizedPlan().toString().split("RepartitionByExpression", 1)[1]
    assert "tag#" in below and "IN (DATE,PLAC,TYPE)" in below
    first = {(r.record_xref, r.type): r for r in made.collect()}[("@I1@", "BIRT")]
    assert (first.date_raw, first.note, first.sequence) == ("ABT 1871", "born at home\nsecond line and more", 2)


def test_date_patterns_are_not_repeated_for_every_use_of_a_date(spark):
    dates = standardise.parse_dates(spark.sql("SELECT 1L AS tree_id, 'e' AS event_id, concat('ABT ', id) AS date_raw FROM range(1870, 1872)"))
    plan = dates._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < plan.count(standardise.DAY_PATTERN) < 25


def test_parse_is_the_same_with_and_without_broadcasting_the_manifest(spark, parsed, monkeypatch):
    from kinfold.functions import columns

    rows = [("A", n, t) for n, t in FILE_A] + [("B", n, t) for n, t in FILE_B]
    lines = spark.createDataFrame(rows, "file_id string, line_no bigint, text string")
    ts = dt.datetime(2025, 1, 1)
    manifest = spark.createDataFrame(
        [(1, "A", "a.ged", "/a.ged", 10, ts), (2, "B", "b.ged", "/b.ged", None, ts)],
        "tree_id bigint, file_id string, file_name string, path string, size bigint, synced_at timestamp",
    )
    monkeypatch.setattr(ingest, "bounded_broadcast", lambda df: columns.bounded_broadcast(df, max_rows=0))
    shuffled = ingest.parse_lines(lines, manifest)
    cols = [c for c in parsed.columns if c != "file_name"]
    assert sorted(map(tuple, shuffled.select(cols).collect())) == sorted(map(tuple, parsed.select(cols).collect()))
