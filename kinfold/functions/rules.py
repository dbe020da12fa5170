"""Rule tables of the research scoring: signal weights, applicability, category weights and actions.

Each signal row: (code, category, intent, base score, reason label, dimension, always applicable,
restrictions).  A restriction that is present must hold for the signal to count for a person;
the names are those of the applicability columns (21 in all, listed in RESTRICTIONS).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The 21 applicability restriction columns, in table order.
RESTRICTIONS = [
    "applies_always", "min_birth_year", "max_birth_year", "sex_restriction", "requires_expected_to_die",
    "requires_lifespan_gte", "requires_survived_past_40", "requires_working_age", "requires_census_years",
    "requires_post_1837_event", "requires_has_document", "requires_transcript", "requires_citations",
    "requires_family_events", "requires_proximity_lte", "requires_total_facts_gte", "requires_death_recorded",
    "not_young_death", "requires_dna_match_tag", "requires_dna_ancestor_tag", "requires_generation_lte",
]

# Signal weights: code, category, intent, base score, dimension, always, restrictions.
SIGNALS = [
    ("NO_BIRTH_RECORDED", "completeness", "integrity", 30, "completeness", True, {}),
    ("NO_DEATH_RECORDED", "completeness", "integrity", 20, "completeness", False,
     {"max_birth_year": 1930, "requires_expected_to_die": True}),
    ("NO_MARRIAGES", "completeness", "integrity", 15, "completeness", False,
     {"not_young_death": True}),
    ("NO_CHILDREN", "completeness", "integrity", 10, "completeness", False,
     {"requires_proximity_lte": 1, "not_young_death": True}),
    ("MISSING_PARENT", "completeness", "integrity", 25, "completeness", True, {}),
    ("MISSING_CENSUS_COVERAGE", "completeness", "integrity", 20, "completeness", False,
     {"requires_census_years": True}),
    ("UNCOVERED_SOURCES", "completeness", "integrity", 20, "completeness", False,
     {"requires_citations": True}),
    ("DOCS_NOT_TRANSCRIBED", "completeness", "integrity", 15, "completeness", False,
     {"requires_has_document": True}),
    ("LATE_LIFE_GAP", "completeness", "integrity", 15, "completeness", False,
     {"requires_survived_past_40": True}),
    ("EARLY_LIFE_ONLY", "completeness", "integrity", 10, "completeness", False,
     {"requires_family_events": True}),
    ("CHILD_GAPS", "completeness", "integrity", 10, "completeness", True, {}),
    ("UNCONFIRMED_MILITARY", "completeness", "integrity", 15, "completeness", False,
     {"min_birth_year": 1867, "max_birth_year": 1929}),
    ("MISSING_OCCUPATION", "completeness", "integrity", 10, "completeness", False,
     {"sex_restriction": "M", "requires_working_age": True}),
    ("MISSING_BURIAL", "completeness", "integrity", 8, "completeness", True, {}),
    ("NO_RESIDENCE", "completeness", "integrity", 10, "completeness", False,
     {"requires_lifespan_gte": 20}),
    ("NO_DOCUMENTS_AT_ALL", "evidence", "integrity", 40, "evidence", False,
     {"min_birth_year": 1600}),
    ("FACT_CONFLICT", "evidence", "integrity", 30, "evidence", False,
     {"requires_transcript": True}),
    ("TRANSCRIPT_ONLY_FACTS", "evidence", "integrity", 20, "evidence", False,
     {"requires_transcript": True}),
    ("VERY_LOW_EVIDENCE_DENSITY", "evidence", "integrity", 30, "evidence", True, {}),
    ("LOW_EVIDENCE_DENSITY", "evidence", "integrity", 15, "evidence", True, {}),
    ("SINGLE_SOURCE_DEPENDENCE", "evidence", "integrity", 25, "evidence", False,
     {"requires_total_facts_gte": 3}),
    ("UNSOURCED_FAMILY_EVENTS", "evidence", "integrity", 25, "evidence", True, {}),
    ("IMPRECISE_DATES", "evidence", "integrity", 10, "evidence", False,
     {"requires_post_1837_event": True}),
    ("INCOMPLETE_NAME", "evidence", "integrity", 10, "evidence", True, {}),
    ("IMPRECISE_PLACES", "evidence", "integrity", 10, "evidence", False,
     {"min_birth_year": 1600}),
    ("MIGRANT", "texture", "narrative", 30, "narrative", True, {}),
    ("CONFIRMED_MILITARY", "texture", "narrative", 25, "narrative", True, {}),
    ("YOUNG_DEATH", "texture", "narrative", 20, "narrative", True, {}),
    ("NEWSPAPER_MENTION", "texture", "narrative", 25, "narrative", True, {}),
    ("WILL_OR_PROBATE", "texture", "narrative", 20, "narrative", True, {}),
    ("LARGE_FAMILY", "texture", "narrative", 15, "narrative", True, {}),
    ("STORY_WRITTEN", "texture", "narrative", -50, "narrative", True, {}),
    ("MULTIPLE_SPOUSES", "family", "narrative", 40, "narrative", True, {}),
    ("TRANSCRIPT_RICH", "context", "narrative", 25, "narrative", True, {}),
    ("VARIED_OCCUPATIONS", "texture", "narrative", 20, "narrative", True, {}),
    ("POSSIBLE_MARRIAGE", "completeness", "integrity", 0, "narrative", False,
     {"sex_restriction": "F"}),
    ("POSSIBLE_CHILDREN", "completeness", "integrity", 0, "narrative", False,
     {"max_birth_year": 1895, "sex_restriction": "F"}),
    ("POSSIBLE_RESIDENCE", "completeness", "integrity", 0, "narrative", False,
     {"requires_family_events": True}),
    ("DNA_CITATION_MISSING", "completeness", "integrity", 20, "completeness", False,
     {"requires_dna_match_tag": True}),
    ("DNA_PATH_INCOMPLETE", "completeness", "integrity", 25, "completeness", False,
     {"requires_dna_match_tag": True}),
    ("NO_DNA_CORROBORATION", "completeness", "integrity", 25, "completeness", False,
     {"requires_proximity_lte": 0, "requires_generation_lte": 6}),
    ("COMMON_ANCESTOR_UNVERIFIED", "evidence", "integrity", 20, "evidence", False,
     {"requires_dna_ancestor_tag": True}),
]
SIGNAL_CODES = [s[0] for s in SIGNALS]

# Category weights within each intent.
CATEGORY_WEIGHTS = [
    ("integrity", "evidence", 0.60),
    ("integrity", "completeness", 0.40),
    ("narrative", "texture", 0.45),
    ("narrative", "family", 0.30),
    ("narrative", "context", 0.25),
]

# Default research actions: the record to look for, the effort, and the signals that such a record settles.
ACTIONS = [
    ("FIND_BIRTH_RECORD", 1, ["NO_BIRTH_RECORDED", "INCOMPLETE_NAME", "MISSING_PARENT"]),
    ("FIND_MARRIAGE_RECORD", 1, ["NO_MARRIAGES", "POSSIBLE_MARRIAGE", "MULTIPLE_SPOUSES"]),
    ("FIND_DEATH_RECORD", 1, ["NO_DEATH_RECORDED", "MISSING_BURIAL", "YOUNG_DEATH"]),
    ("FIND_CHILDREN", 2, ["NO_CHILDREN", "CHILD_GAPS", "POSSIBLE_CHILDREN", "LARGE_FAMILY"]),
    ("FIND_HOUSEHOLDS", 1, ["MISSING_CENSUS_COVERAGE", "NO_RESIDENCE", "POSSIBLE_RESIDENCE", "EARLY_LIFE_ONLY", "LATE_LIFE_GAP"]),
    ("FIND_WORK_AND_SERVICE", 2, ["MISSING_OCCUPATION", "VARIED_OCCUPATIONS", "UNCONFIRMED_MILITARY", "CONFIRMED_MILITARY"]),
    ("FIND_JOURNEYS", 3, ["MIGRANT"]),
    ("GET_CITED_DOCUMENTS", 2, ["NO_DOCUMENTS_AT_ALL", "UNCOVERED_SOURCES"]),
    ("READ_DOCUMENTS", 1, ["DOCS_NOT_TRANSCRIBED", "TRANSCRIPT_ONLY_FACTS", "FACT_CONFLICT"]),
    ("CITE_MORE_SOURCES", 2, ["LOW_EVIDENCE_DENSITY", "VERY_LOW_EVIDENCE_DENSITY", "SINGLE_SOURCE_DEPENDENCE", "UNSOURCED_FAMILY_EVENTS"]),
    ("SHARPEN_DATES_AND_PLACES", 2, ["IMPRECISE_DATES", "IMPRECISE_PLACES"]),
    ("LINK_DNA_MATCH", 2, ["DNA_CITATION_MISSING", "DNA_PATH_INCOMPLETE", "NO_DNA_CORROBORATION", "COMMON_ANCESTOR_UNVERIFIED"]),
]


def weights_table(spark: SparkSession) -> DataFrame:
    """Signal weights with all 21 restriction columns (NULL where a restriction does not apply)."""
    types = {
        "min_birth_year": "int", "max_birth_year": "int", "sex_restriction": "string",
        "requires_lifespan_gte": "int", "requires_proximity_lte": "int", "requires_total_facts_gte": "int",
        "requires_generation_lte": "int",
    }
    cols = ["signal_code string", "category string", "intent string", "base_score int", "dimension string"] + [f"{r} {types.get(r, 'boolean')}" for r in RESTRICTIONS]
    rows = []
    for code, cat, intent, base, dim, always, restr in SIGNALS:
        rows.append((code, cat, intent, base, dim, always, *[restr.get(r) for r in RESTRICTIONS[1:]]))
    return spark.createDataFrame(rows, ", ".join(cols))


def category_weights_table(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(CATEGORY_WEIGHTS, "intent string, category string, weight double")


def actions_table(spark: SparkSession) -> DataFrame:
    """One row per research action; a caller may pass a table of this form instead."""
    return spark.createDataFrame(ACTIONS, "action_code string, effort int, signals array<string>")
