"""Named queries: each takes (spark, dataset folder) and returns a DataFrame.

Queries share one `Pipeline` per (session, folder), so layers written by one
query are read by the next instead of being recomputed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinfold.functions.columns import select_columns
from kinfold.plans.pipeline import Pipeline, public_event_ids


def _p(spark: SparkSession, folder: str) -> Pipeline:
    return Pipeline.of(spark, folder)


def _also_write(spark: SparkSession, folder: str, *queries: Callable[[SparkSession, str], DataFrame]) -> None:
    """Write the results of other queries that belong to a whole job, each as a table of its name."""
    for query in queries:
        _p(spark, folder).publish(query.__name__, lambda: query(spark, folder))


# ---- ingest ---------------------------------------------------------------------------------
def latest_export(spark: SparkSession, folder: str) -> DataFrame:
    """The export file to load for each tree: newest sync, ties by file id."""
    return select_columns(
        _p(spark, folder).latest,
        "tree_id bigint, file_id string, file_name string, path string, size bigint, synced_at timestamp",
    )


def ingest_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-blank export line parsed into level, record id, tag and value."""
    return select_columns(
        _p(spark, folder).lines,
        "tree_id bigint, file_id string, line_no bigint, level int, xref_id string, tag string, value string, "
        "malformed boolean, file_name string, synced_at timestamp",
    )


def export_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    """Line count and order-sensitive content hash of each export file."""
    return select_columns(
        _p(spark, folder).fingerprints, "tree_id bigint, file_id string, line_count bigint, hash string"
    )


def ingest_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Skip, block or accept each tree's newest export against the load ledger."""
    return select_columns(
        _p(spark, folder).gate,
        "tree_id bigint, file_id string, line_count bigint, hash string, prev_file_id string, "
        "prev_line_count bigint, prev_hash string, decision string",
    )


def ingest_export(spark: SparkSession, folder: str) -> DataFrame:
    """Whole load job: land the lines of accepted exports and enter the files in the ledger."""
    from kinfold.plans import jobs

    p = _p(spark, folder)
    landed = jobs.ingest_export(p, p.lasting("ingest_ledger"), p.lasting("landed_lines"), p.run_ts)
    return select_columns(
        landed,
        "tree_id bigint, file_id string, line_no bigint, level int, xref_id string, tag string, value string, "
        "malformed boolean, file_name string, synced_at timestamp, ingested_at timestamp",
    )


def record_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Each parsed line with the id of the record it belongs to."""
    return select_columns(
        _p(spark, folder).filled,
        "file_id string, line_no bigint, level int, tag string, xref_id string, record_xref string",
    )


def largest_records(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k records with most lines in each tree's newest export."""
    from kinfold.operators import ingest

    p = _p(spark, folder)
    return select_columns(
        ingest.largest_records(p.filled, p.latest, k),
        "tree_id bigint, file_id string, record_xref string, lines bigint, rank int",
    )


def enrich_export_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Nesting context of each line with continuation text folded in."""
    return select_columns(
        _p(spark, folder).hierarchy,
        "file_id string, line_no bigint, level int, tag string, value string, record_xref string, "
        "parent_line_no bigint, event_line_no bigint, event_tag string, blocked boolean, "
        "note_root_line_no bigint, source_root_line_no bigint, citation_root_line_no bigint, full_text string",
    )


def assemble_notes(spark: SparkSession, folder: str) -> DataFrame:
    """Notes of each event and source record joined in line order."""
    return select_columns(
        _p(spark, folder).notes, "file_id string, owner_kind string, owner_line_no bigint, note string"
    )


# ---- entities -------------------------------------------------------------------------------
def generate_events(spark: SparkSession, folder: str) -> DataFrame:
    """One row per event of person and family records with first date, place and type."""
    _p(spark, folder).publish("events", lambda: _p(spark, folder).events, ["type"])
    return select_columns(
        _p(spark, folder).events,
        "tree_id bigint, event_id string, record_xref string, line_no bigint, type string, subtype string, "
        "value string, date_raw string, place_raw string, note string, sequence int, ordinal int",
    )


def generate_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Source records with title, author, publication, text, repository and notes."""
    _also_write(spark, folder, event_citations, person_citations)
    return select_columns(
        _p(spark, folder).sources,
        "tree_id bigint, source_xref string, title string, author string, publication string, text string, "
        "repository_xref string, note string",
    )


def event_citations(spark: SparkSession, folder: str) -> DataFrame:
    """Citations of sources inside events."""
    return select_columns(
        _p(spark, folder).event_citations,
        "tree_id bigint, event_id string, source_xref string, line_no bigint, date_raw string, page string, "
        "text string, note string, url string, apid string, hpid string, wpid string",
    )


def person_citations(spark: SparkSession, folder: str) -> DataFrame:
    """Citations attached directly to a person."""
    return select_columns(
        _p(spark, folder).person_citations,
        "tree_id bigint, person_id string, source_xref string, line_no bigint, page string, date_raw string, "
        "text string, note string, url string",
    )


def build_silver_tables(spark: SparkSession, folder: str) -> DataFrame:
    """People with name parts, sex, suffix, description and note."""
    _also_write(
        spark, folder, families, family_children, event_participants, relationships, repositories, tags, person_tags,
        media_objects, media_links,
    )
    return select_columns(
        _p(spark, folder).persons,
        "tree_id bigint, person_id string, name_raw string, given_name_raw string, surname_raw string, "
        "given_name string, surname string, sex string, suffix string, description string, note string",
    )


def person_names(spark: SparkSession, folder: str) -> DataFrame:
    """Given name and surname split from each recorded name."""
    from kinfold.operators import entities

    return select_columns(
        entities.split_names(_p(spark, folder).persons),
        "tree_id bigint, person_id string, given_name string, surname string, name_type string",
    )


def families(spark: SparkSession, folder: str) -> DataFrame:
    """One row per family record."""
    return select_columns(
        _p(spark, folder).families,
        "tree_id bigint, family_id string, husband_id string, wife_id string, relationship_type string",
    )


def family_children(spark: SparkSession, folder: str) -> DataFrame:
    """One row per child listed in a family."""
    return select_columns(
        _p(spark, folder).family_children,
        "tree_id bigint, family_id string, child_id string, line_no bigint, father_relation string, "
        "mother_relation string",
    )


def event_participants(spark: SparkSession, folder: str) -> DataFrame:
    """Who takes part in each event and in what role."""
    return select_columns(
        _p(spark, folder).participants,
        "tree_id bigint, event_id string, person_id string, role string, origin string",
    )


def relationships(spark: SparkSession, folder: str) -> DataFrame:
    """Spouse and parent-to-child edges."""
    return select_columns(
        _p(spark, folder).relationships,
        "tree_id bigint, from_id string, to_id string, type string, relation string, family_id string",
    )


def repositories(spark: SparkSession, folder: str) -> DataFrame:
    """Repository records."""
    from kinfold.operators import entities

    return select_columns(
        entities.repositories(_p(spark, folder).tree_lines),
        "tree_id bigint, repository_id string, name string, address string, note string",
    )


def tags(spark: SparkSession, folder: str) -> DataFrame:
    """User tag definitions with category names."""
    return select_columns(
        _p(spark, folder).tags,
        "tree_id bigint, tag_id string, name string, note string, category_id string, category_name string",
    )


def person_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Tags applied to people."""
    return select_columns(
        _p(spark, folder).person_tags, "tree_id bigint, person_id string, tag_id string, line_no bigint"
    )


def media_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Media records with their descriptive fields."""
    from kinfold.operators import entities

    return select_columns(
        entities.media_objects(_p(spark, folder).tree_lines),
        "tree_id bigint, media_id string, type string, media_type string, title string, date_raw string, "
        "description string, object_ref string, created string",
    )


def media_links(spark: SparkSession, folder: str) -> DataFrame:
    """Links from people, events and citations to media records."""
    from kinfold.operators import entities

    p = _p(spark, folder)
    return select_columns(
        public_event_ids(entities.media_links(p.tree_lines, p.keyed_events)),
        "tree_id bigint, person_id string, media_id string, line_no bigint, linked_to string, event_id string, "
        "source_xref string",
    )


# ---- kinship graph --------------------------------------------------------------------------
def generation_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Each direct ancestor's generation from the root with one shortest path."""
    return select_columns(
        _p(spark, folder).depth, "tree_id bigint, person_id string, depth int, path array<string>"
    )


def generation_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Known direct ancestors per generation of each tree."""
    from kinfold.operators import graph

    return select_columns(
        graph.generation_counts(_p(spark, folder).depth),
        "tree_id bigint, depth int, people bigint, possible bigint, fill_pct double",
    )


def ancestral_depth_and_proximity(spark: SparkSession, folder: str) -> DataFrame:
    """Distance of each reached person from the nearest direct ancestor, with path."""
    return select_columns(
        _p(spark, folder).proximity,
        "tree_id bigint, person_id string, proximity int, path array<string>, nearest_ancestor_id string, "
        "via_spouse boolean",
    )


def lineage_context(spark: SparkSession, folder: str) -> DataFrame:
    """Proximity, generation of the nearest ancestor, flags and lineage label."""
    return select_columns(
        _p(spark, folder).lineage,
        "tree_id bigint, person_id string, proximity int, depth int, is_direct_ancestor boolean, "
        "is_close_collateral boolean, label string",
    )


def multiplier_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """People per proximity and depth cell with the combined integrity multiplier (20 largest cells)."""
    from kinfold.operators import graph

    return select_columns(
        graph.multiplier_breakdown(_p(spark, folder).lineage),
        "tree_id bigint, proximity int, depth int, people bigint, multiplier double",
    )


def person_branch(spark: SparkSession, folder: str) -> DataFrame:
    """Great-grandparent line each reached person descends from or belongs to."""
    return select_columns(
        _p(spark, folder).branches, "tree_id bigint, person_id string, branch_id string, branch_label string"
    )


def tree_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Per branch: pedigree fill in generations 3 to 8 and depth reached."""
    from kinfold.operators import graph

    p = _p(spark, folder)
    return select_columns(
        graph.tree_shape(p.proximity, p.branches, p.depth),
        "tree_id bigint, branch_id string, branch_label string, ancestors_3_8 bigint, fill_pct double, "
        "max_depth int, depth_pct double",
    )


# ---- dates and places -----------------------------------------------------------------------
def parse_event_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Each event's free-text date as a closed interval with type, precision and confidence."""
    return select_columns(
        _p(spark, folder).dates,
        "tree_id bigint, event_id string, date_raw string, date_type string, date_start date, date_end date, "
        "precision string, confidence string",
    )


def normalise_places(spark: SparkSession, folder: str) -> DataFrame:
    """Dimension of distinct raw place strings per tree."""
    _also_write(spark, folder, event_place_link)
    return select_columns(
        _p(spark, folder).places,
        "tree_id bigint, variant_id string, place_raw string, display string, place_key string, token_count int, "
        "country string, level string, event_count bigint",
    )


def event_place_link(spark: SparkSession, folder: str) -> DataFrame:
    """Each event attached to its place variant by exact raw text."""
    from kinfold.operators import standardise

    p = _p(spark, folder)
    return select_columns(
        public_event_ids(standardise.event_place_link(p.keyed_events, p.places)),
        "tree_id bigint, event_id string, place_raw string, variant_id string",
    )


def place_variant_count_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct place keys per tree (HyperLogLog++, 1% relative error)."""
    v = _p(spark, folder).places
    return select_columns(
        v.groupBy("tree_id").agg(F.approx_count_distinct("place_key", rsd=0.01).alias("distinct_keys_approx")),
        "tree_id bigint, distinct_keys_approx bigint",
    )


# ---- person marts ---------------------------------------------------------------------------
def event_details(spark: SparkSession, folder: str) -> DataFrame:
    """Each event with parsed date, point date, year and inferred country."""
    return select_columns(
        _p(spark, folder).details,
        "tree_id bigint, event_id string, record_xref string, type string, subtype string, value string, "
        "place_raw string, date_raw string, date_type string, date_parsed date, year_parsed int, "
        "country_inferred string",
    )


def person_life(spark: SparkSession, folder: str) -> DataFrame:
    """One row per person with names and vital dates, years and places."""
    return select_columns(
        _p(spark, folder).life,
        "tree_id bigint, person_id string, given_name string, first_name string, surname string, "
        "display_name string, sex string, birth_date date, birth_year int, birth_date_type string, "
        "birth_place string, death_date date, death_year int, death_date_type string, death_place string",
    )


def person_fact_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per-person counts of marriages, children, parents, occupations, residences, census flags, precisions."""
    return _p(spark, folder).fact_summary


def person_evidence_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Source density per person."""
    return select_columns(
        _p(spark, folder).evidence,
        "tree_id bigint, person_id string, total_facts bigint, total_sources bigint, avg_sources_per_fact double, "
        "marriage_events bigint, child_events bigint, family_events bigint, sourced_family_events bigint",
    )


def materialise_person_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Every person's events in date order with age, ordinals and gaps."""
    return select_columns(
        _p(spark, folder).timeline,
        "tree_id bigint, person_id string, event_id string, role string, type string, date_parsed date, age int, "
        "ordinal int, sequence int, days_since_same int, gap_same_bucket string, days_since_any int, "
        "gap_any_bucket string",
    )


def lifespan_context(spark: SparkSession, folder: str) -> DataFrame:
    """First and last dated event year, oldest age, event count and assumed end of life."""
    return select_columns(
        _p(spark, folder).lifespan,
        "tree_id bigint, person_id string, birth_year int, death_year int, first_year int, last_year int, "
        "max_age int, dated_events bigint, end_year int, span int",
    )


def census_expectation(spark: SparkSession, folder: str) -> DataFrame:
    """Census years each person should appear in and those with no residence or census event."""
    return select_columns(
        _p(spark, folder).census,
        "tree_id bigint, person_id string, expected array<int>, missing array<int>, missing_count int",
    )


# ---- documents ------------------------------------------------------------------------------
def document_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Surname, forename, year and document type read from each file name."""
    return select_columns(
        _p(spark, folder).catalog,
        "file_id string, tree_id bigint, folder string, file_name string, surname string, forename string, "
        "year int, raw_type string, parse_ok boolean",
    )


def document_media_types(spark: SparkSession, folder: str) -> DataFrame:
    """Supported image or PDF type of each document file, by extension."""
    return select_columns(
        _p(spark, folder).media, "file_id string, tree_id bigint, extension string, mime_type string, supported boolean"
    )


def transcribe_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One transcript row per page of each catalogued document."""
    _also_write(spark, folder, document_run_log)
    return select_columns(
        _p(spark, folder).transcripts,
        "file_id string, tree_id bigint, file_name string, surname string, forename string, year int, "
        "doc_type string, doc_type_detected string, page_number int, text string, confidence string, "
        "needs_review boolean",
    )


def document_run_log(spark: SparkSession, folder: str) -> DataFrame:
    """One status row per document file with pages, error text and token usage."""
    return select_columns(
        _p(spark, folder).run_log,
        "file_id string, tree_id bigint, folder string, status string, page_count int, error string, "
        "prompt_tokens bigint, output_tokens bigint, thinking_tokens bigint, total_tokens bigint",
    )


def extract_transcript_facts(spark: SparkSession, folder: str) -> DataFrame:
    """One row per fact read from each kept fact-extraction response."""
    return select_columns(
        _p(spark, folder).facts,
        "file_id string, person_id string, fact_type string, fact_value string, fact_year int, confidence string, "
        "inferred boolean, doc_type string",
    )


def fact_backlog(spark: SparkSession, folder: str, max_chars: int = 4000) -> DataFrame:
    """Transcribed pages of confidently matched documents that still need fact extraction."""
    p = _p(spark, folder)
    m = p.matches.where(F.col("confidence").isin("HIGH", "MEDIUM")).select("file_id", "person_id")
    done = p.facts.select("file_id").distinct()
    x = (
        p.transcripts.where(F.col("text").isNotNull() & (F.col("text") != ""))
        .join(m, "file_id")
        .join(done, "file_id", "left_anti")
    )
    return select_columns(
        x.withColumn("text", F.substring("text", 1, max_chars)),
        "tree_id bigint, file_id string, page_number int, person_id string, text string",
    )


# ---- linkage --------------------------------------------------------------------------------
def person_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """Married names and father's surname a person may appear under."""
    return select_columns(
        _p(spark, folder).aliases, "tree_id bigint, person_id string, alias string, alias_type string, note string"
    )


def match_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """People whose name fits the subject named in each transcribed document."""
    return select_columns(
        _p(spark, folder).candidates,
        "tree_id bigint, file_id string, person_id string, via_alias boolean, candidate_count bigint",
    )


def match_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each transcribed document linked to at most one person."""
    _also_write(spark, folder, match_diagnostics, source_coverage)
    return select_columns(
        _p(spark, folder).matches, "tree_id bigint, file_id string, person_id string, confidence string, method string"
    )


def match_diagnostics(spark: SparkSession, folder: str) -> DataFrame:
    """Why each transcribed document matched nobody."""
    from kinfold.operators import linkage

    p = _p(spark, folder)
    return select_columns(
        linkage.match_diagnostics(p.transcripts, p.matches, p.life, p.aliases),
        "tree_id bigint, file_id string, surname_hits bigint, alias_hits bigint, name_hits bigint, reason string",
    )


def citation_years(spark: SparkSession, folder: str) -> DataFrame:
    """Per person and cited source: category, provider id and the year the record refers to."""
    return _p(spark, folder).citation_years


def source_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each citation is covered by a matched, transcribed document of its category and year."""
    return _p(spark, folder).coverage


def uncovered_people(spark: SparkSession, folder: str, k: int = 50) -> DataFrame:
    """People with most uncovered citations per tree, with the source titles involved."""
    from kinfold.operators import linkage

    p = _p(spark, folder)
    return linkage.uncovered_people(p.coverage, p.life, p.branches, k)


def _comparison(spark: SparkSession, folder: str, fact_type: str) -> DataFrame:
    return select_columns(
        _p(spark, folder).comparisons.where(F.col("fact_type") == fact_type),
        "tree_id bigint, person_id string, file_id string, fact_type string, transcript_value string, "
        "tree_value string, status string, severity string, note string",
    )


def compare_birth_year(spark: SparkSession, folder: str) -> DataFrame:
    """Birth years read from documents against the tree's birth year."""
    return _comparison(spark, folder, "birth_year")


def compare_death_year(spark: SparkSession, folder: str) -> DataFrame:
    """Death years read from documents against the tree's death year."""
    return _comparison(spark, folder, "death_year")


def compare_birth_place(spark: SparkSession, folder: str) -> DataFrame:
    """Birth places read from documents against the tree's birth place."""
    return _comparison(spark, folder, "birth_place")


def compare_occupation(spark: SparkSession, folder: str) -> DataFrame:
    """Occupations read from documents against every occupation in the person's timeline."""
    return _comparison(spark, folder, "occupation")


def compare_transcript_facts(spark: SparkSession, folder: str) -> DataFrame:
    """All four fact comparisons in one table."""
    _also_write(spark, folder, conflict_queue, linkage_summary)
    return select_columns(
        _p(spark, folder).comparisons,
        "tree_id bigint, person_id string, file_id string, fact_type string, transcript_value string, "
        "tree_value string, status string, severity string, note string",
    )


def conflict_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Review list of conflicts and transcript-only facts, by severity then name."""
    from kinfold.operators import linkage

    p = _p(spark, folder)
    return linkage.conflict_queue(p.comparisons, p.life)


def linkage_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of matches, coverage statuses and comparison outcomes."""
    from kinfold.operators import linkage

    p = _p(spark, folder)
    return linkage.linkage_summary(p.matches, p.coverage, p.comparisons)


# ---- DNA ------------------------------------------------------------------------------------
def dna_normalise(spark: SparkSession, folder: str) -> DataFrame:
    """Raw DNA match rows cleaned into one typed row per kit, day and match."""
    return select_columns(
        _p(spark, folder).dna_batches,
        "kit_id string, batch_date date, match_name string, shared_cm double, side string, "
        "predicted_relationship string, has_common_ancestor boolean, tree_info string, tree_people_count bigint, "
        "avatar_type string, managed_by string",
    )


_STATE_SPEC = (
    "kit_id string, match_name string, shared_cm double, side string, predicted_relationship string, "
    "has_common_ancestor boolean, tree_info string, tree_people_count bigint, avatar_type string, "
    "managed_by string, first_seen date, last_seen date, active boolean"
)


def load_dna_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Current match list per kit after every batch."""
    return select_columns(_p(spark, folder).dna_state, _STATE_SPEC)


def dna_match_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The match list kept current by a stream over the batch rows."""
    from kinfold.streaming import jobs

    p = _p(spark, folder)
    out = jobs.dna_match_stream(spark, p.src.path("dna_match_batches"), p.lasting("dna_match_stream"))
    return select_columns(out, _STATE_SPEC)


def page_transcript_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Transcripts kept current by a stream over page responses, retries replacing earlier attempts."""
    from kinfold.streaming import jobs

    p = _p(spark, folder)
    out = jobs.page_transcript_stream(spark, p.src.path("page_responses"), p.catalog,
                                      p.lasting("page_transcript_stream"))
    return select_columns(
        out, "file_id string, tree_id bigint, page_number int, text string, confidence string, needs_review boolean"
    )


def build_dna_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Per DNA-tagged person and kit citation: citation details and the synced match."""
    _also_write(spark, folder, dna_coverage)
    return select_columns(
        _p(spark, folder).person_dna,
        "tree_id bigint, person_id string, role string, citation_line_no bigint, kit_id string, match_name string, "
        "cited_cm double, segments int, predicted_relationship string, access_date string, "
        "state_shared_cm double, state_active boolean",
    )


def dna_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per branch: direct ancestors, tagged share, matches, close matches and unlinked close matches."""
    from kinfold.operators import dna

    p = _p(spark, folder)
    return dna.dna_coverage(p.person_dna, p.dna_state, p.table("dna_kits"), p.proximity, p.branches)


def dna_path_audit(spark: SparkSession, folder: str) -> DataFrame:
    """For each DNA-matched person, whether the path to their ancestor carries the required tags."""
    return select_columns(_p(spark, folder).dna_paths, "tree_id bigint, person_id string, incomplete boolean")


def dna_ancestor_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Common ancestors that no DNA match's path runs through."""
    return select_columns(_p(spark, folder).dna_ancestors, "tree_id bigint, person_id string, unverified boolean")


def expected_dna(spark: SparkSession, folder: str) -> DataFrame:
    """The share of DNA that each blood relative should have in common with the root person, beside what the match lists report."""
    return select_columns(_p(spark, folder).expected_dna, "tree_id bigint, person_id string, expected_share double, shared_cm double")


# ---- pedigree reports -----------------------------------------------------------------------
def cousin_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per branch: siblings of depth-3 and depth-4 ancestors with descendants two or four steps down."""
    return _p(spark, folder).cousins


def ancestor_coverage_view(spark: SparkSession, folder: str) -> DataFrame:
    """One row per ancestor up to generation 6 with birth, marriage, death and census coverage and DNA flag."""
    return _p(spark, folder).ancestor_coverage


def generation_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per generation: ancestors, covered births, marriages and deaths, DNA confirmations."""
    from kinfold.operators import pedigree

    return pedigree.generation_coverage(_p(spark, folder).ancestor_coverage)


# ---- canonical places -----------------------------------------------------------------------
def create_canonical_places(spark: SparkSession, folder: str) -> DataFrame:
    """Each place variant with its active canonical place, seeded from place keys."""
    return select_columns(
        _p(spark, folder).place_assignments,
        "tree_id bigint, variant_id string, place_key string, canonical_id string, preferred_name string, "
        "country string",
    )


def merge_places_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict for every place merge request against the canonical places of its tree."""
    _also_write(spark, folder, apply_place_merges)
    return select_columns(
        _p(spark, folder).place_merge_plan,
        "tree_id bigint, source_id string, target_id string, reason string, verdict string, source_name string, "
        "target_name string, variants_affected bigint",
    )


def apply_place_merges(spark: SparkSession, folder: str) -> DataFrame:
    """Whole merge job: retire the sources of valid requests, move their variants and return every canonical place.

    Writes the places with pointer, reason and time, the variants with their new place, the log of
    merges and the requests that were turned down.
    """
    from kinfold.operators import places

    p = _p(spark, folder)
    plan = p.place_merge_plan
    merged, variants, log = places.apply_merges(plan, p.canonicals, p.places, p.run_ts)
    merged = p.publish("merged_places", lambda: merged)
    variants = p.publish("merged_place_variants", lambda: variants)
    p.publish("place_merge_log", lambda: log)
    p.publish("rejected_place_merges", lambda: plan.where(F.col("verdict") != "valid"))
    return select_columns(
        places.place_totals(merged, variants, event_place_link(spark, folder)),
        "tree_id bigint, canonical_id string, preferred_name string, is_active boolean, merged_into string, "
        "final_id string, variants bigint, events bigint",
    )


def place_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    """Every canonical place, and the wider places its name implies, with parish, county, country, parent and events."""
    from kinfold.operators import places

    p = _p(spark, folder)
    return select_columns(
        places.place_hierarchy(p.canonicals, p.place_assignments, event_place_link(spark, folder)),
        "tree_id bigint, place_id string, name string, implied boolean, parish string, county string, "
        "country string, parent_id string, events bigint, events_within bigint",
    )


def export_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Records added, removed or changed between each tree's two newest exports."""
    from kinfold.operators import changes

    p = _p(spark, folder)
    return select_columns(
        changes.export_changes(p.filled, p.table("export_manifest")),
        "tree_id bigint, record_xref string, record_type string, change string, lines_added bigint, lines_removed bigint",
    )


def source_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Source titles of each tree in the categories of the user's title table."""
    from kinfold.operators import settings

    p = _p(spark, folder)
    return select_columns(
        settings.source_categories(p.table("tree_settings"), p.sources, p.event_citations, p.person_citations),
        "tree_id bigint, source_title string, category string, mapped boolean, sources bigint, citations bigint",
    )


def rule_table_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Unknown actions and wrong weight sums in the user's scoring rules."""
    from kinfold.operators import settings

    return settings.rule_table_checks(_p(spark, folder).table("tree_settings"))


def shareable_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Each tree's newest export without the details of people who may be alive; also written as one text file per tree."""
    from kinfold.operators import sharing

    p = _p(spark, folder)
    shared = p.shareable
    sharing.write_exports(shared, p.store.path("exports"))
    return select_columns(shared, "tree_id bigint, line_no bigint, text string")


# ---- signals and scores ---------------------------------------------------------------------
def current_story_status(spark: SparkSession, folder: str) -> DataFrame:
    """Current story state per person from the repeatedly edited story record."""
    return select_columns(
        _p(spark, folder).story,
        "tree_id bigint, person_id string, story_written boolean, story_title string, story_doc_id string, "
        "story_url string, published_at date, updated_at timestamp",
    )


def document_context(spark: SparkSession, folder: str) -> DataFrame:
    """Per person: citations, uncovered citations and document, transcript and comparison flags."""
    return _p(spark, folder).doc_context


def detect_research_signals(spark: SparkSession, folder: str) -> DataFrame:
    """One wide row per person: 42 research signals (fired and applicable) with context."""
    return _p(spark, folder).signals


def signals_long(spark: SparkSession, folder: str) -> DataFrame:
    """One row per person and signal code with whether it fired."""
    return _p(spark, folder).signals_long.select("tree_id", "person_id", "signal_code", "fired")


def signal_applicability(spark: SparkSession, folder: str) -> DataFrame:
    """Per person and signal: weight, category and whether the signal applies."""
    return _p(spark, folder).applicability


def score_people(spark: SparkSession, folder: str) -> DataFrame:
    """Completeness, evidence and overall scores per person."""
    return _p(spark, folder).scores


def story_potential(spark: SparkSession, folder: str) -> DataFrame:
    """Percent rank of fired narrative weight, zero for written stories, with a ready flag."""
    return _p(spark, folder).weighted.select(
        "tree_id", "person_id", "narrative_fired", "story_written", "story_potential", "story_ready", "overall_score")


def weighted_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores scaled by proximity and depth into four ranking scores."""
    return _p(spark, folder).weighted.select(
        "tree_id", "person_id", "proximity", "depth", "proximity_factor", "depth_factor", "completeness_score",
        "evidence_score", "overall_score", "story_potential", "weighted_completeness", "weighted_evidence",
        "weighted_overall", "weighted_story")


def branch_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per branch: head count, mean and minimum scores, stories written and ready, direct ancestors."""
    return _p(spark, folder).branch_scores


def integrity_priority(spark: SparkSession, folder: str) -> DataFrame:
    """Older integrity priority per person with capped sums, multipliers, reasons and band."""
    return _p(spark, folder).integrity


def narrative_priority(spark: SparkSession, folder: str) -> DataFrame:
    """Older narrative priority per person with capped category sums, multipliers, reasons and band."""
    return _p(spark, folder).narrative


def health_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Older blended health score per person."""
    from kinfold.operators import scoring

    p = _p(spark, folder)
    return scoring.health_scores(p.integrity, p.narrative, p.story)


def next_best_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Top three research actions per person and intent."""
    from kinfold.functions.rules import actions_table
    from kinfold.operators import scoring

    return scoring.next_best_actions(_p(spark, folder).applicability, actions_table(spark))


def score_leaderboard(spark: SparkSession, folder: str, metric: str = "weighted_overall", direction: str = "asc",
                      k: int = 20) -> DataFrame:
    """Top k people per tree by a score and direction, with fired narrative signals."""
    from kinfold.operators import scoring

    return scoring.score_leaderboard(_p(spark, folder).weighted, metric, direction, k)


def story_progress(spark: SparkSession, folder: str, goal: int = 50) -> DataFrame:
    """Per tree: stories written, ready, remaining to a goal, and people."""
    from kinfold.operators import scoring

    return scoring.story_progress(_p(spark, folder).weighted, goal)


def weekly_worklist(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """For the next four planned weeks, the top people of the week's branch ranked by the week's mode."""
    from kinfold.operators import scoring

    p = _p(spark, folder)
    return scoring.weekly_worklist(p.weighted, scoring.planned_weeks(p.table("week_plan"), p.branch_scores, p.as_of), k)


def snapshot_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Dated person and branch score rows appended to the history (each table guarded on rerun)."""
    from kinfold.plans import jobs

    p = _p(spark, folder)
    people, _branches = jobs.snapshot_scores(p, p.lasting("history"), p.as_of)
    return people


def latest_snapshots(spark: SparkSession, folder: str, n: int = 2) -> DataFrame:
    """Rows of each tree's n most recent snapshot dates, snapshots of earlier sessions included."""
    from kinfold.operators import scoring
    from kinfold.plans import jobs

    p = _p(spark, folder)
    return scoring.latest_snapshots(jobs.score_history(p, p.lasting("history")), n)


def score_trends(spark: SparkSession, folder: str) -> DataFrame:
    """How each branch's people and scores changed from one snapshot date to the next."""
    from kinfold.operators import history

    return select_columns(
        history.score_trends(_p(spark, folder).table("score_history")),
        "tree_id bigint, branch_id string, snapshot_date date, previous_date date, people bigint, "
        "mean_completeness double, mean_evidence double, mean_overall double, overall_change double, joined bigint, "
        "newly_written bigint",
    )


def plan_results(spark: SparkSession, folder: str) -> DataFrame:
    """What each week of the research plan did for its branch, in scores and written stories."""
    from kinfold.operators import history

    p = _p(spark, folder)
    return select_columns(
        history.plan_results(p.table("week_plan"), p.table("score_history")),
        "tree_id bigint, week_start date, mode string, branch_id string, skipped boolean, before_date date, after_date date, "
        "people bigint, completeness_change double, evidence_change double, overall_change double, newly_written bigint",
    )


# ---- calibration ----------------------------------------------------------------------------
def signal_fire_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Share of people firing each signal, with warnings."""
    return _p(spark, folder).fire_rates


def score_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Per score dimension: min, exact interpolated percentiles, max, mean, count, counts at 0 and 100."""
    from kinfold.operators import calibration

    return calibration.score_distribution(_p(spark, folder).weighted)


def score_distribution_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate percentiles of each score dimension."""
    from kinfold.operators import calibration

    return calibration.score_distribution_approx(_p(spark, folder).weighted)


def score_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Per score dimension: counts and shares in floor buckets of 10."""
    from kinfold.operators import calibration

    return calibration.score_histogram(_p(spark, folder).weighted)


def signal_contribution(spark: SparkSession, folder: str) -> DataFrame:
    """Per signal: base score x category weight x fire rate."""
    from kinfold.functions.rules import category_weights_table, weights_table
    from kinfold.operators import calibration

    return calibration.signal_contribution(_p(spark, folder).fire_rates, weights_table(spark),
                                           category_weights_table(spark))


def score_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Three-by-three completeness against evidence bands, with fixed and tertile cuts."""
    from kinfold.operators import calibration

    w = _p(spark, folder).weighted
    return calibration.score_crosstab(w, "fixed").unionByName(calibration.score_crosstab(w, "tertile"))


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Per story cut: unwritten people at or above it, direct ancestors and branches."""
    from kinfold.operators import calibration

    w = _p(spark, folder).weighted
    return calibration.threshold_sweep(w, "weighted_story", 60, 100, 1).unionByName(
        calibration.threshold_sweep(w, "story_potential", 55, 90, 5))


def quality_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Data invariants with their violation counts."""
    from kinfold.operators import calibration

    p = _p(spark, folder)
    return calibration.quality_checks(p.places, p.place_assignments, p.table("tree_settings"), p.scores, p.signals)


def calibrate_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Whole calibration job: every calibration report written, then their index of row counts."""
    from kinfold.plans import jobs

    p = _p(spark, folder)
    return jobs.calibrate(spark, folder, p.store.path("calibration"))
