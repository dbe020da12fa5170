"""Documents and the people they may be about, on a small tree made up for the tests."""

from __future__ import annotations

import pytest

from kinfold.operators import linkage

LIFE = "tree_id long, person_id string, given_name string, surname string, birth_year int, death_year int"
PAGES = "file_id string, tree_id long, surname string, forename string, year int, doc_type string"
TIMELINE = "tree_id long, person_id string, type string, year_parsed int"


@pytest.fixture(scope="module")
def tables(spark):
    life = [("a", "Tom", "Ash", 1800, 1850), ("b", "Tom Lee", "Ash", 1840, 1900), ("c", "tom jr.", "ash ", 1842, None), ("d", "Ann", "Fox", 1841, None)]
    aliases = [("d", "Ash", "MARRIED_NAME"), ("d", "ASH", "FATHER_SURNAME"), ("b", "Ash", "MARRIED_NAME")]
    pages = [("birth", "Ash", "Tom", 1841, "BirthCertificate"), ("late", "Ash", "Tom Lee", 1990, "Census"), ("wedding", "ASH", "Ann", 1861, "MarriageCertificate"),
             ("undated", "Ash", "Tom", None, "Census"), ("nobody", "Ash", "Zed", 1861, "Census"), ("set", "Ash", "Tom", 1841, "Census")]
    return (
        spark.createDataFrame([(f, 1, *rest) for f, *rest in pages], PAGES),
        spark.createDataFrame([(1, *person) for person in life], LIFE),
        spark.createDataFrame([(1, *alias) for alias in aliases], "tree_id long, person_id string, alias string, alias_type string"),
    )


def test_best_candidate_of_each_document(spark, tables):
    near = spark.createDataFrame([(1, "b", 0), (1, "d", 3)], "tree_id long, person_id string, proximity int")
    timeline = spark.createDataFrame([(1, "d", "MARR", 1860)], TIMELINE)
    overrides = spark.createDataFrame([("set", 1, "a")], "file_id string, tree_id long, person_id string")
    got = {r.file_id: (r.person_id, r.confidence, r.method) for r in linkage.match_documents(*tables, near, timeline, overrides).collect()}
    assert got == {
        "birth": ("b", "HIGH", "EXACT_MULTI"), "late": ("c", "LOW", "EXACT_MULTI"), "wedding": ("d", "HIGH", "EXACT_ALIAS"),
        "undated": ("b", "MEDIUM", "EXACT_MULTI"), "set": ("a", "HIGH", "MANUAL"),
    }


def test_pairs_of_documents_and_people_are_not_shuffled(spark, tables):
    """Many documents about one name that many people bear: what is shuffled grows with both, not with their product."""
    pages = spark.range(300).selectExpr("cast(id as string) file_id", "1L tree_id", "'Ash' surname", "'Tom' forename", "1850 year", "'Census' doc_type")
    life = spark.range(300).selectExpr("1L tree_id", "cast(id as string) person_id", "'Tom' given_name", "'Ash' surname", "1840 birth_year", "1900 death_year")
    near = spark.createDataFrame([], "tree_id long, person_id string, proximity int")
    found = linkage.match_documents(pages, life, tables[2], near, spark.createDataFrame([], TIMELINE), spark.createDataFrame([], "file_id string, tree_id long, person_id string"))
    assert {(r.person_id, r.method) for r in found.collect()} == {("0", "EXACT_MULTI")}
    plan = found._jdf.queryExecution().executedPlan()
    assert max(shuffled_rows(plan)) <= 300 * spark.sparkContext.defaultParallelism


def shuffled_rows(plan) -> list[int]:
    """Rows that each shuffle of an executed plan wrote."""
    name = plan.getClass().getSimpleName()
    if name == "AdaptiveSparkPlanExec":
        return shuffled_rows(plan.executedPlan())
    if name.endswith("QueryStageExec"):
        return shuffled_rows(plan.plan())
    own = [plan.metrics().apply("shuffleRecordsWritten").value()] if name == "ShuffleExchangeExec" else []
    children = plan.children()
    return own + [rows for i in range(children.size()) for rows in shuffled_rows(children.apply(i))]
