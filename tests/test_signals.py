"""Every research signal on a made-up person who fires it and one who stays just short of it."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from kinfold.functions.rules import SIGNAL_CODES
from kinfold.operators import linkage, signals
from kinfold.operators.marts import CENSUS_YEARS

# A well documented man; none of the signals fires for him.
SETTLED = {
    "tree_id": 1, "person_id": "settled", "display_name": "Ned Ash", "given_name": "Ned", "surname": "Ash", "sex": "M",
    "birth_year": 1850, "death_year": 1920, "first_year": 1850, "last_year": 1920, "end_year": 1920, "span": 71, "max_age": 70,
    "birth_place": "Eastby, Kent", "death_place": "Eastby, Kent", "birth_date_precision": "DAY", "death_date_precision": "DAY",
    "marriage_date_precision": "DAY", "earliest_marriage_year": 1875, "has_given_name": True, "has_surname": True,
    "num_marriages": 1, "num_child_births": 2, "num_parents": 2, "num_family_units": 1, "max_days_between_child_births": 730,
    "num_military": 0, "num_occupations": 1, "num_burials": 1, "num_residences": 1, "num_migration": 0, "num_countries": 1,
    "total_facts": 9, "total_sources": 9, "avg_sources_per_fact": 1.0, "family_events": 3, "sourced_family_events": 3,
    "expected": [1851], "missing_count": 0, "proximity": 0, "depth": 2, "branch_id": "b", "branch_label": "Ash",
    "citation_count": 9, "uncovered_count": 1, "matched_files": 1, "non_index_files": 1, "has_untranscribed_document": False,
    "has_military_document": False, "has_newspaper": False, "has_will_or_probate": False, "has_conflict": False,
    "has_transcript_only": False, "dna_match_tag": False, "dna_kit_citation": False, "dna_ancestor_tag": True,
    "dna_path_incomplete": False, "dna_ancestor_unverified": False, "story_written": False,
} | {f"census_{year}": 1 for year in CENSUS_YEARS}

WOMAN = {"sex": "F"}
# Signal: what makes it fire, and what comes close without firing it.
CASES = {
    "NO_BIRTH_RECORDED": ({"birth_year": None}, {"birth_date_precision": None}),
    "NO_DEATH_RECORDED": ({"death_year": None}, {"death_year": None, "birth_year": 1931, "end_year": 2011}),
    "NO_MARRIAGES": ({"num_marriages": 0}, {"num_marriages": 0, "death_year": 1865}),
    "NO_CHILDREN": ({"num_child_births": 0}, {"num_child_births": 0, "proximity": 2}),
    "MISSING_PARENT": ({"num_parents": 1}, {"num_parents": 3}),
    "MISSING_CENSUS_COVERAGE": ({"missing_count": 1}, {"missing_count": None}),
    "UNCOVERED_SOURCES": ({"uncovered_count": 2}, {"uncovered_count": None}),
    "DOCS_NOT_TRANSCRIBED": ({"has_untranscribed_document": True}, {"has_untranscribed_document": None}),
    "LATE_LIFE_GAP": ({"death_year": None, "last_year": 1889}, {"death_year": None, "last_year": 1890}),
    "EARLY_LIFE_ONLY": ({"max_age": 25}, {"max_age": 26}),
    "CHILD_GAPS": ({"max_days_between_child_births": 731}, {"num_marriages": 0, "num_child_births": 0}),
    "UNCONFIRMED_MILITARY": ({"birth_year": 1880}, {"birth_year": 1880, "has_military_document": True}),
    "MISSING_OCCUPATION": ({"num_occupations": 0}, {"num_occupations": 0} | WOMAN),
    "MISSING_BURIAL": ({"num_burials": 0}, {"num_burials": 0, "death_year": 1836}),
    "NO_RESIDENCE": ({"num_residences": 0}, {"num_residences": 0, "span": 19}),
    "NO_DOCUMENTS_AT_ALL": ({"matched_files": None}, {"matched_files": 2}),
    "FACT_CONFLICT": ({"has_conflict": True}, {"has_conflict": None}),
    "TRANSCRIPT_ONLY_FACTS": ({"has_transcript_only": True}, {"has_transcript_only": None}),
    "VERY_LOW_EVIDENCE_DENSITY": ({"avg_sources_per_fact": None}, {"avg_sources_per_fact": 0.3}),
    "LOW_EVIDENCE_DENSITY": ({"avg_sources_per_fact": 0.99}, {"avg_sources_per_fact": 2.0}),
    "SINGLE_SOURCE_DEPENDENCE": ({"total_sources": 1, "total_facts": 3}, {"total_sources": 1, "total_facts": 2}),
    "UNSOURCED_FAMILY_EVENTS": ({"sourced_family_events": 2}, {"family_events": None, "sourced_family_events": None}),
    "IMPRECISE_DATES": ({"birth_date_precision": "MONTH"}, {"birth_date_precision": "MONTH", "birth_year": 1836}),
    "INCOMPLETE_NAME": ({"has_surname": False}, {"display_name": None}),
    "IMPRECISE_PLACES": ({"death_place": "Kent"}, {"death_place": None, "death_year": None}),
    "MIGRANT": ({"num_countries": 2}, {"num_countries": None}),
    "CONFIRMED_MILITARY": ({"has_military_document": True}, {"num_military": None}),
    "YOUNG_DEATH": ({"span": 40}, {"span": 41}),
    "NEWSPAPER_MENTION": ({"has_newspaper": True}, {"has_newspaper": None}),
    "WILL_OR_PROBATE": ({"has_will_or_probate": True}, {"has_will_or_probate": None}),
    "LARGE_FAMILY": ({"num_child_births": 6}, {"num_child_births": 5}),
    "STORY_WRITTEN": ({"story_written": True}, {"story_written": None}),
    "MULTIPLE_SPOUSES": ({"num_family_units": 2}, {"num_family_units": None}),
    "TRANSCRIPT_RICH": ({"non_index_files": 2}, {"matched_files": 2}),
    "VARIED_OCCUPATIONS": ({"num_occupations": 2}, {"num_occupations": None}),
    "POSSIBLE_MARRIAGE": ({"num_marriages": 0} | WOMAN, {"num_marriages": 0, "census_1939": 0} | WOMAN),
    "POSSIBLE_CHILDREN": (WOMAN, {"census_1911": 0} | WOMAN),
    "POSSIBLE_RESIDENCE": ({"num_residences": 0}, {"num_residences": 0, "num_marriages": 0, "num_child_births": 0}),
    "DNA_CITATION_MISSING": ({"dna_match_tag": True}, {"dna_match_tag": True, "dna_kit_citation": True}),
    "DNA_PATH_INCOMPLETE": ({"dna_path_incomplete": True}, {"dna_path_incomplete": None}),
    "NO_DNA_CORROBORATION": ({"dna_ancestor_tag": None, "depth": 6}, {"dna_ancestor_tag": None, "depth": 7}),
    "COMMON_ANCESTOR_UNVERIFIED": ({"dna_ancestor_unverified": True}, {"dna_ancestor_unverified": None}),
}


@pytest.fixture(scope="module")
def judged(spark):
    people = [SETTLED] + [SETTLED | change | {"person_id": f"{code} {kind}"}
                          for code, both in CASES.items() for kind, change in zip(("fires", "short"), both)]
    columns = {name: "double" if name == "avg_sources_per_fact" else "array<int>" if name == "expected" else
               {int: "int", str: "string", bool: "boolean"}[type(value)] for name, value in SETTLED.items()}
    context = spark.createDataFrame([tuple(p[c] for c in columns) for p in people], ", ".join(f"{c} {t}" for c, t in columns.items()))
    return {row.person_id: row for row in signals.person_signals(context, dt.date(2026, 3, 8)).collect()}


def test_every_signal_has_a_case():
    assert set(CASES) == set(SIGNAL_CODES)


def test_a_settled_life_fires_nothing(judged):
    assert [code for code in CASES if judged["settled"][f"SIGNAL_{code}"]] == []


@pytest.mark.parametrize("code", CASES)
def test_signal_fires_only_when_it_should(judged, code):
    assert judged[f"{code} fires"][f"SIGNAL_{code}"] is True
    assert judged[f"{code} short"][f"SIGNAL_{code}"] is False


def test_restrictions_limit_where_signals_apply(judged):
    def applies(person: str, code: str) -> bool:
        return judged[person][f"APPLIES_{code}"]

    assert applies("settled", "MISSING_OCCUPATION") and not applies("POSSIBLE_CHILDREN fires", "MISSING_OCCUPATION")
    assert applies("settled", "NO_CHILDREN") and not applies("NO_CHILDREN short", "NO_CHILDREN")
    assert applies("settled", "NO_MARRIAGES") and not applies("NO_MARRIAGES short", "NO_MARRIAGES")
    assert applies("settled", "NO_RESIDENCE") and not applies("NO_RESIDENCE short", "NO_RESIDENCE")
    assert applies("NO_BIRTH_RECORDED fires", "NO_BIRTH_RECORDED") and not applies("NO_BIRTH_RECORDED fires", "NO_DOCUMENTS_AT_ALL")
    assert not applies("NO_DOCUMENTS_AT_ALL fires", "DOCS_NOT_TRANSCRIBED")


def test_conflicts_queue_by_severity_then_name(spark):
    names = {"p1": "Ann Ash", "p2": "An", "p3": None, "p4": "Anna", "p5": "Zoe"}
    life = spark.createDataFrame([(t, *p) for t in (1, 2) for p in names.items()], "tree_id long, person_id string, display_name string")
    found = [(t, person, f"f{n}", "birth_year", "1", "2", status, severity, "note")
             for t in (1, 2) for person in names for n in range(3)
             for status, severity in (("CONFLICT", "HIGH"), ("CONFLICT", "LOW"), ("TRANSCRIPT_ONLY", None), ("MATCH", None))]
    schema = ", ".join(f"{c} {'long' if c == 'tree_id' else 'string'}" for c in linkage.COMPARISON_COLUMNS)
    got = linkage.conflict_queue(spark.createDataFrame(found, schema), life).orderBy("tree_id", "queue_position").collect()

    def order(row: Row) -> tuple:
        return (row.tree_id, ["HIGH", "MEDIUM", "LOW", None].index(row.severity), row.display_name is None, row.display_name or "", row.file_id)

    assert [order(r) for r in got] == sorted(order(r) for r in got)
    assert [r.queue_position for r in got] == [*range(1, 46)] * 2


def test_events_without_a_place_keep_no_country(spark):
    from kinfold.operators import marts

    text = "record_xref string, type string, subtype string, value string, place_raw string, date_raw string, sequence int"
    events = spark.createDataFrame([(1, "e1", "r", "BIRT", None, None, "Eastby", None, 1), (1, "e2", "r", "DEAT", None, None, None, None, 2)],
                                   f"tree_id long, event_id string, {text}")
    dates = spark.createDataFrame([], "tree_id long, event_id string, date_type string, date_start date, date_end date")
    places = spark.createDataFrame([(1, "Eastby", "England"), (1, None, "Nowhere")], "tree_id long, place_raw string, country string")
    got = marts.event_details(events, dates, places)
    assert {r.event_id: r.country_inferred for r in got.collect()} == {"e1": "England", "e2": None}
    assert got.where(F.col("place_raw").isNull()).count() == 1
