"""Whole jobs: the tables that they write, second runs, and rules on small inputs made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from kinfold.operators import linkage, marts
from kinfold.plans import jobs, queries
from kinfold.plans.pipeline import Pipeline


def test_load_lands_each_file_once(spark, tiny, tmp_path):
    p = Pipeline.of(spark, tiny)
    ledger, landed = f"{tmp_path}/ledger", f"{tmp_path}/landed"
    first = jobs.ingest_export(p, ledger, landed, p.run_ts).count()
    accepted = p.gate.where("decision = 'accept'")
    assert first == p.lines.join(accepted, "file_id", "left_semi").count() > 0
    entries = spark.read.parquet(ledger).count()
    assert entries == p.table("ingest_ledger").count() + accepted.count()
    assert jobs.ingest_export(p, ledger, landed, p.run_ts).count() == first
    assert spark.read.parquet(ledger).count() == entries
    assert queries.ingest_export(spark, tiny).count() == first


def test_jobs_write_their_tables(spark, tiny):
    p = Pipeline.of(spark, tiny)
    written = {
        queries.generate_events: ["events"],
        queries.generate_sources: ["event_citations", "person_citations"],
        queries.build_silver_tables: ["families", "family_children", "relationships", "media_links", "person_tags"],
        queries.normalise_places: ["event_place_link"],
        queries.transcribe_documents: ["document_run_log"],
        queries.match_documents: ["match_diagnostics", "source_coverage"],
        queries.build_dna_gold: ["dna_coverage"],
        queries.compare_transcript_facts: ["conflict_queue", "linkage_summary"],
    }
    for job, tables in written.items():
        job(spark, tiny)
        for name in tables:
            assert spark.read.parquet(p.store.path(f"tables/{name}")).columns
    assert spark.read.parquet(p.store.path("tables/events")).count() == queries.generate_events(spark, tiny).count()


def test_place_merges_keep_every_variant(spark, sf001):
    p = Pipeline.of(spark, sf001)
    plan = queries.merge_places_batch(spark, sf001)
    places = queries.apply_place_merges(spark, sf001).cache()
    valid = plan.where("verdict = 'valid'").select("tree_id", "source_id").distinct()
    assert places.where("NOT is_active").count() == valid.count() > 0
    assert places.where("NOT is_active AND (variants > 0 OR merged_into IS NULL)").count() == 0
    active = places.where("is_active").select("tree_id", F.col("canonical_id").alias("final_id"))
    assert places.join(active, ["tree_id", "final_id"], "left_anti").count() == 0
    assert places.agg(F.sum("variants")).first()[0] == p.place_assignments.where("canonical_id IS NOT NULL").count()
    assert spark.read.parquet(p.store.path("tables/place_merge_log")).where("actor IS NULL").count() == 0


def test_occupations_match_on_whole_words(spark):
    said = ["Master mariner", "miner", "Coal Miner", "mine", "private", "...", None]
    facts = spark.createDataFrame([("f", "p", v, None, "occupation", "high") for v in said], "file_id string, person_id string, fact_value string, fact_year int, fact_type string, confidence string")
    timeline = spark.createDataFrame([(1, "p", "OCCU", v) for v in ("master builder", "coal miner", " ")], "tree_id long, person_id string, type string, value string")
    files = spark.createDataFrame([("f", 1)], "file_id string, tree_id long")
    got = {row.transcript_value: row.status for row in linkage.compare_occupation(facts, timeline, files).collect()}
    assert got == {"Master mariner": "CONFLICT", "miner": "MATCH", "Coal Miner": "MATCH", "mine": "CONFLICT"}


def test_a_document_covers_citations_of_all_its_page_types(spark):
    citations = spark.createDataFrame([(1, "p", t, t, None, 1881) for t in ("Census", "Probate", "Directory")], "tree_id long, person_id string, source_title string, source_category string, provider_id string, citation_year int")
    matches = spark.createDataFrame([(1, "f", "p")], "tree_id long, file_id string, person_id string")
    pages = spark.createDataFrame([("f", "Census", 1881, "text"), ("f", "Probate", 1881, "text")], "file_id string, doc_type_detected string, year int, text string")
    timeline = spark.createDataFrame([], "tree_id long, person_id string, type string, year_parsed int")
    got = {row.source_category: row.has_transcript for row in linkage.source_coverage(citations, matches, pages, timeline).collect()}
    assert got == {"Census": True, "Probate": True, "Directory": False}


def test_layers_keep_events_by_a_short_key(spark, tiny):
    p = Pipeline.of(spark, tiny)
    for keyed, public in ((p.keyed_citations, p.event_citations), (p.keyed_participants, p.participants), (p.keyed_timeline, p.timeline)):
        assert keyed.where("length(event_id) >= 40").isEmpty() and not keyed.isEmpty()
        assert public.join(p.events, ["tree_id", "event_id"], "left_anti").isEmpty()
        assert public.where("length(event_id) <> 64").isEmpty()


def test_lines_of_chosen_exports_are_not_stored_twice(spark, tiny):
    p = Pipeline.of(spark, tiny)
    assert set(p.tree_lines.inputFiles()) >= set(p.hierarchy.inputFiles())


def test_fact_summary_shuffles_events_instead_of_partial_sums(spark, tiny):
    p = Pipeline.of(spark, tiny)
    made = marts.person_fact_summary(p.keyed_timeline, p.life, p.relationships, p.families, p.keyed_dates)
    assert "RepartitionByExpression [tree_id" in made._jdf.queryExecution().optimizedPlan().toString()
    assert made.count() == p.life.count()


def test_own_events_reach_the_timeline_without_a_join(spark, tiny):
    p = Pipeline.of(spark, tiny)
    made = marts.person_timeline(p.keyed_participants, p.keyed_details, p.life)
    joined = made._jdf.queryExecution().optimizedPlan().toString()
    assert "role#" in joined and "IN (MARR,BIRT,BAPM,CHR)" in joined
    every = p.keyed_participants.join(p.life, ["tree_id", "person_id"], "left_semi").select("tree_id", "person_id", "event_id", "role")
    assert made.select(*every.columns).exceptAll(every).isEmpty() and every.exceptAll(made.select(*every.columns)).isEmpty()
