"""Search lists, people on pages and shareable exports, on small families made up for the tests."""

from __future__ import annotations

from pathlib import Path

import pytest

from kinfold.operators import sharing
from kinfold.sources.storage import LayerStore

LIFE = "tree_id long, person_id string, given_name string, first_name string, surname string, birth_year int"
EDGES = "tree_id long, from_id string, to_id string, type string"


@pytest.fixture(scope="module")
def edges(spark):
    """Ned and Ada have Tom and Zoë; Tom has Kit."""
    found = [("ned", "ada", "spouse"), *((p, c, "parent") for p, c in (("ned", "tom"), ("ada", "tom"), ("ned", "zoe"), ("ada", "zoe"), ("tom", "kit")))]
    return spark.createDataFrame([(1, *edge) for edge in found], EDGES)


def test_exports_withhold_the_living(spark, edges, tmp_path):
    """Only Kit may be alive: the others were born long ago, are buried, or have a child who was born long ago."""
    life = spark.createDataFrame([(1, p, None, None, None, year) for p, year in (("ned", 1900), ("ada", None), ("tom", 1935), ("zoe", 1930), ("kit", None))], LIFE)
    events = spark.createDataFrame([(1, "tom", "BURI"), (1, "kit", "BIRT")], "tree_id long, record_xref string, type string")
    alive = sharing.maybe_alive(LayerStore(spark), life, events, edges)
    assert {r.person_id for r in alive.collect()} == {"kit"}

    people = spark.createDataFrame([(1, "@I1@", None, None, None, None), (1, "@I2@", None, None, None, None), (2, "@I1@", None, None, None, None)], LIFE)
    families = spark.createDataFrame([(1, "@F1@", "@I1@", None)], "tree_id long, family_id string, husband_id string, wife_id string")
    records = {
        None: ["0  HEAD x", "1  CHAR UTF-8"],
        "@I1@": ["0 @I1@ INDI ", "1  NAME Kit /Ash/", "2  GIVN Kit", "1  NAME Kitty /Ash/", "1  FAMS @F1@", "1  NOTE @N1@", "1  NOTE @N2@"],
        "@I2@": ["0 @I2@ INDI ", "1  NAME Ned /Ash/", "1  NOTE @N2@"],
        "@F1@": ["0 @F1@ FAM ", "1  HUSB @I1@", "1  MARR ", "2  PLAC Kent"],
        "@N1@": ["0 @N1@ NOTE private", "1  CONT more"], "@N2@": ["0 @N2@ NOTE shared"], "@N3@": ["0 @N3@ NOTE unused", "0  TRLR "],
    }
    rows = [(1, record, *line.split(" ", 3)) for record, lines in records.items() for line in lines] + [(2, "@I1@", "0", "@I1@", "INDI", "")]
    rows = [(tree, n, int(level), xref or None, tag, value or None, record) for n, (tree, record, level, xref, tag, value) in enumerate(rows)]
    lines = spark.createDataFrame(rows, "tree_id long, line_no long, level int, xref_id string, tag string, value string, record_xref string")
    shared = sharing.shareable_lines(lines, people, families, people.where("tree_id = 1 AND person_id = '@I1@'").select("tree_id", "person_id"))
    sharing.write_exports(shared, f"{tmp_path}/exports")
    files = {f.parent.name: f.read_text().splitlines() for f in Path(tmp_path).rglob("*.txt")}
    assert files == {"tree_id=2": ["0 @I1@ INDI"], "tree_id=1": [
        "0 HEAD x", "1 CHAR UTF-8", "0 @I1@ INDI", "1 NAME Living", "1 FAMS @F1@", "0 @I2@ INDI", "1 NAME Ned /Ash/", "1 NOTE @N2@",
        "0 @F1@ FAM", "1 HUSB @I1@", "0 @N2@ NOTE shared", "0 @N3@ NOTE unused", "0 TRLR"]}
