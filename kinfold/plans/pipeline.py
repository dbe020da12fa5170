"""The layered pipeline of one dataset.

A `Pipeline` wires the operators into layers (parsed lines, hierarchy,
entities, marts, graph, documents, linkage, DNA, signals, scores).  Each layer
is computed once, written under the session's checkpoint folder and read back,
so every later layer starts from a short plan over Parquet and many queries of
one session share the work.
"""

from __future__ import annotations

import datetime as dt
import functools
import hashlib
import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from kinfold.functions.columns import sha256_hex
from kinfold.sources.storage import LayerStore
from kinfold.sources.tables import TableSource

DEFAULT_AS_OF = dt.date(2026, 3, 8)
DEFAULT_RUN_TS = dt.datetime(2026, 3, 8, 0, 0, 0)

_lock = threading.RLock()
_pipelines: dict[tuple, "Pipeline"] = {}


def layer(fn):
    """Mark a method as a materialised layer: computed once, written, then read back."""
    name = fn.__name__

    @functools.wraps(fn)
    def wrapper(self: "Pipeline") -> DataFrame:
        with _lock:
            if name not in self._layers:
                df = fn(self)
                self._layers[name] = self.store.put(df, name) if self.materialise else df
            return self._layers[name]

    return property(wrapper)


def with_event_ids(keyed: str):
    """The layer `keyed` with public event ids.

    An event's id is the SHA-256 of its key (record, tag and place in the record).  Hashes don't compress, so
    layers store and join events by the key, and ids are worked out when a table is returned.
    """
    return property(lambda self: public_event_ids(getattr(self, keyed)))


def public_event_ids(rows: DataFrame) -> DataFrame:
    return rows.withColumn("event_id", sha256_hex("event_id"))


class Pipeline:
    """All layers of one dataset folder, built lazily on first use."""

    events = with_event_ids("keyed_events")
    event_citations = with_event_ids("keyed_citations")
    participants = with_event_ids("keyed_participants")
    dates = with_event_ids("keyed_dates")
    details = with_event_ids("keyed_details")
    timeline = with_event_ids("keyed_timeline")

    def __init__(self, spark: SparkSession, folder: str, store: LayerStore | None = None,
                 as_of: dt.date = DEFAULT_AS_OF, run_ts: dt.datetime = DEFAULT_RUN_TS, materialise: bool = True,
                 block_lines: int | None = None):
        self.spark = spark
        self.src = TableSource(spark, folder)
        self.store = store or LayerStore(spark)
        self.as_of = as_of
        self.run_ts = run_ts
        self.materialise = materialise
        self.block_lines = block_lines
        self._layers: dict[str, DataFrame] = {}
        self._published: dict[str, DataFrame] = {}

    @classmethod
    def of(cls, spark: SparkSession, folder: str) -> "Pipeline":
        """The shared pipeline of (session, folder): layers built by one query serve the next."""
        key = (id(spark), spark.sparkContext.applicationId, folder.rstrip("/"))
        with _lock:
            p = _pipelines.get(key)
            if p is None:
                p = cls(spark, folder)
                _pipelines[key] = p
            return p

    def table(self, name: str) -> DataFrame:
        return self.src.table(name)

    def publish(self, name: str, make: Callable[[], DataFrame], partition_by: list[str] | None = None) -> DataFrame:
        """Write a job's table under `tables/` in this run's folder, once, and return it as written."""
        with _lock:
            if name not in self._published:
                self._published[name] = self.store.put(make(), f"tables/{name}", partition_by)
            return self._published[name]

    def lasting(self, name: str) -> str:
        """A folder for state of this dataset that outlives the session, so that a later one goes on from there.

        It lies under `spark.kinfold.state.dir`, apart for each dataset folder; without that setting it is in this
        run's folder and ends with it.
        """
        root = self.spark.conf.get("spark.kinfold.state.dir", None)
        dataset = hashlib.sha256(self.src.folder.encode()).hexdigest()[:16]
        return f"{root.rstrip('/')}/{dataset}/{name}" if root else self.store.path(name)

    # ---- ingest -------------------------------------------------------------------------
    @layer
    def latest(self) -> DataFrame:
        from kinfold.operators import ingest

        return ingest.latest_export(self.table("export_manifest"))

    @layer
    def lines(self) -> DataFrame:
        from kinfold.operators import ingest

        return ingest.parse_lines(self.table("export_lines"), self.table("export_manifest"))

    @layer
    def fingerprints(self) -> DataFrame:
        from kinfold.operators import ingest

        return ingest.export_fingerprint(self.lines)

    @layer
    def gate(self) -> DataFrame:
        from kinfold.operators import ingest

        latest_fp = self.fingerprints.join(self.latest.select("file_id"), "file_id", "left_semi")
        return ingest.ingest_gate(self.latest, latest_fp, self.table("ingest_ledger"))

    def _records(self) -> DataFrame:
        """Lines with their record, not stored, so that a step that goes on within records needs no shuffle of its own."""
        from kinfold.operators import ingest

        kw = {"block_lines": self.block_lines} if self.block_lines else {}
        return ingest.record_fill(self.lines, **kw)

    @layer
    def filled(self) -> DataFrame:
        return self._records().drop("part")

    @layer
    def hierarchy(self) -> DataFrame:
        from kinfold.operators import hierarchy

        return hierarchy.enrich_lines(self._records())

    @layer
    def notes(self) -> DataFrame:
        from kinfold.operators import hierarchy

        return hierarchy.assemble_notes(self.hierarchy)

    @functools.cached_property
    def tree_lines(self) -> DataFrame:
        """Hierarchy rows of each tree's chosen export, with tree_id: read from the hierarchy, not stored again."""
        from kinfold.operators import entities

        return entities.latest_hierarchy(self.hierarchy, self.latest)

    # ---- entities -----------------------------------------------------------------------
    @layer
    def keyed_events(self) -> DataFrame:
        from kinfold.operators import entities

        return entities.events(self.tree_lines)

    @layer
    def sources(self) -> DataFrame:
        from kinfold.operators import entities

        return entities.sources(self.tree_lines)

    @layer
    def keyed_citations(self) -> DataFrame:
        from kinfold.operators import entities

        return entities.event_citations(self.tree_lines, self.keyed_events)

    @layer
    def person_citations(self) -> DataFrame:
        from kinfold.operators import entities

        return entities.person_citations(self.tree_lines)

    @layer
    def persons(self) -> DataFrame:
        from kinfold.operators import entities

        return entities.persons(self.tree_lines)

    @layer
    def families(self) -> DataFrame:
        from kinfold.operators import entities

        return entities.families(self.tree_lines)

    @layer
    def family_children(self) -> DataFrame:
        from kinfold.operators import entities

        return entities.family_children(self.tree_lines)

    @layer
    def keyed_participants(self) -> DataFrame:
        from kinfold.operators import entities

        return entities.event_participants(self.keyed_events, self.families, self.family_children)

    @layer
    def relationships(self) -> DataFrame:
        from kinfold.operators import entities

        return entities.relationships(self.families, self.family_children)

    @layer
    def tags(self) -> DataFrame:
        from kinfold.operators import entities

        return entities.tags(self.tree_lines)

    @layer
    def person_tags(self) -> DataFrame:
        from kinfold.operators import entities

        return entities.person_tags(self.tree_lines)

    # ---- graph --------------------------------------------------------------------------
    @layer
    def depth(self) -> DataFrame:
        from kinfold.operators import graph

        return graph.generation_depth(self.store, self.relationships, self.table("tree_roots"))

    @layer
    def proximity(self) -> DataFrame:
        from kinfold.operators import graph

        return graph.ancestral_proximity(self.store, self.relationships, self.depth)

    @layer
    def lineage(self) -> DataFrame:
        from kinfold.operators import graph

        return graph.lineage_context(self.proximity, self.depth)

    @layer
    def branches(self) -> DataFrame:
        from kinfold.operators import graph

        return graph.person_branch(self.proximity, self.depth, self.life)

    # ---- standardisation ----------------------------------------------------------------
    @layer
    def keyed_dates(self) -> DataFrame:
        from kinfold.operators import standardise

        return standardise.parse_dates(self.keyed_events)

    @layer
    def places(self) -> DataFrame:
        from kinfold.operators import standardise

        return standardise.place_variants(self.keyed_events)

    # ---- person marts -------------------------------------------------------------------
    @layer
    def keyed_details(self) -> DataFrame:
        from kinfold.operators import marts

        return marts.event_details(self.keyed_events, self.keyed_dates, self.places)

    @layer
    def life(self) -> DataFrame:
        from kinfold.operators import marts

        return marts.person_life(self.persons, self.keyed_details)

    @layer
    def keyed_timeline(self) -> DataFrame:
        from kinfold.operators import marts

        return marts.person_timeline(self.keyed_participants, self.keyed_details, self.life)

    @layer
    def lifespan(self) -> DataFrame:
        from kinfold.operators import marts

        return marts.lifespan_context(self.keyed_timeline, self.life, self.as_of)

    @layer
    def census(self) -> DataFrame:
        from kinfold.operators import marts

        return marts.census_expectation(self.lifespan, self.keyed_timeline)

    @layer
    def evidence(self) -> DataFrame:
        from kinfold.operators import marts

        return marts.person_evidence_summary(self.keyed_participants, self.keyed_events, self.keyed_citations)

    @layer
    def fact_summary(self) -> DataFrame:
        from kinfold.operators import marts

        return marts.person_fact_summary(self.keyed_timeline, self.life, self.relationships, self.families, self.keyed_dates)

    # ---- documents ----------------------------------------------------------------------
    @layer
    def catalog(self) -> DataFrame:
        from kinfold.operators import documents

        return documents.document_catalog(self.table("document_files"))

    @layer
    def media(self) -> DataFrame:
        from kinfold.operators import documents

        return documents.document_media_types(self.table("document_files"))

    @layer
    def transcripts(self) -> DataFrame:
        from kinfold.operators import documents

        return documents.transcripts(self.table("page_responses"), self.catalog)

    @layer
    def run_log(self) -> DataFrame:
        from kinfold.operators import documents

        return documents.run_log(self.table("document_files"), self.table("page_responses"), self.catalog, self.media)

    @layer
    def facts(self) -> DataFrame:
        from kinfold.operators import documents

        return documents.transcript_facts(self.table("fact_responses"), self.catalog)

    # ---- linkage ------------------------------------------------------------------------
    @layer
    def aliases(self) -> DataFrame:
        from kinfold.operators import linkage

        return linkage.person_aliases(self.families, self.family_children, self.life)

    @layer
    def candidates(self) -> DataFrame:
        from kinfold.operators import linkage

        return linkage.match_candidates(self.transcripts, self.life, self.aliases)

    @layer
    def matches(self) -> DataFrame:
        from kinfold.operators import linkage

        return linkage.match_documents(self.transcripts, self.life, self.aliases, self.proximity, self.keyed_timeline,
                                       self.table("match_overrides"))

    @layer
    def citation_years(self) -> DataFrame:
        from kinfold.operators import linkage

        return linkage.citation_years(self.keyed_citations, self.keyed_participants, self.sources, self.life)

    @layer
    def coverage(self) -> DataFrame:
        from kinfold.operators import linkage

        return linkage.source_coverage(self.citation_years, self.matches, self.transcripts, self.keyed_timeline)

    @layer
    def comparisons(self) -> DataFrame:
        from kinfold.operators import linkage

        files = self.table("document_files").select("file_id", "tree_id")
        return (
            linkage.compare_year(self.facts, self.life, files, "birth_year", "birth_year")
            .unionByName(linkage.compare_year(self.facts, self.life, files, "death_year", "death_year"))
            .unionByName(linkage.compare_birth_place(self.facts, self.life, files))
            .unionByName(linkage.compare_occupation(self.facts, self.keyed_timeline, files))
        )

    # ---- DNA ----------------------------------------------------------------------------
    @layer
    def dna_batches(self) -> DataFrame:
        from kinfold.operators import dna

        return dna.normalise(self.table("dna_match_batches"))

    @layer
    def dna_state(self) -> DataFrame:
        from kinfold.operators import dna

        return dna.load_matches(self.dna_batches)

    @layer
    def person_dna(self) -> DataFrame:
        from kinfold.operators import dna

        return dna.person_dna(self.tags, self.person_tags, self.person_citations, self.table("dna_kits"),
                              self.dna_state)

    @layer
    def dna_paths(self) -> DataFrame:
        from kinfold.operators import dna

        return dna.path_audit(self.person_dna, self.proximity, self.tags, self.person_tags)

    @layer
    def dna_ancestors(self) -> DataFrame:
        from kinfold.operators import dna

        return dna.ancestor_audit(self.person_dna, self.proximity, self.tags, self.person_tags)

    @layer
    def expected_dna(self) -> DataFrame:
        from kinfold.operators import inheritance

        return inheritance.expected_dna(self.store, self.relationships, self.table("tree_roots"), self.person_dna)

    # ---- places -------------------------------------------------------------------------
    @layer
    def canonicals(self) -> DataFrame:
        from kinfold.operators import places

        return places.seed_canonicals(self.places, places.empty_canonicals(self.spark))

    @layer
    def place_assignments(self) -> DataFrame:
        from kinfold.operators import places

        return places.assign_variants(self.places, self.canonicals)

    @layer
    def place_merge_plan(self) -> DataFrame:
        from kinfold.operators import places

        return places.merge_plan(self.table("place_merge_requests"), self.canonicals, self.place_assignments)

    # ---- sharing ------------------------------------------------------------------------
    @layer
    def shareable(self) -> DataFrame:
        from kinfold.operators import sharing

        lines = self.filled.where("NOT malformed").drop("tree_id").join(self.latest.select("file_id", "tree_id"), "file_id")
        alive = self.store.scratch(sharing.maybe_alive(self.store, self.life, self.keyed_events, self.relationships), "maybe_alive")
        return sharing.shareable_lines(lines, self.life, self.families, alive)

    # ---- signals and scores -------------------------------------------------------------
    @layer
    def story(self) -> DataFrame:
        from kinfold.operators import signals

        return signals.current_story_status(self.table("story_status"))

    @layer
    def doc_context(self) -> DataFrame:
        from kinfold.operators import signals

        return signals.document_context(self.matches, self.transcripts, self.coverage, self.comparisons)

    @layer
    def context(self) -> DataFrame:
        from kinfold.operators import signals

        dctx = signals.dna_context(self.person_dna, self.dna_paths, self.dna_ancestors)
        return signals.person_context(self.lifespan, self.life, self.fact_summary, self.evidence, self.census,
                                      self.lineage, self.doc_context, dctx, self.story, self.branches)

    @layer
    def signals(self) -> DataFrame:
        from kinfold.operators import signals

        return signals.person_signals(self.context, self.as_of)

    @layer
    def signals_long(self) -> DataFrame:
        from kinfold.operators import signals

        return signals.signals_long(self.signals)

    @layer
    def applicability(self) -> DataFrame:
        from kinfold.functions.rules import weights_table
        from kinfold.operators import scoring

        return scoring.signal_applicability(self.signals_long, weights_table(self.spark))

    @layer
    def scores(self) -> DataFrame:
        from kinfold.operators import scoring

        return scoring.person_scores(self.signals)

    @layer
    def weighted(self) -> DataFrame:
        from kinfold.operators import scoring

        return scoring.weighted_scores(scoring.story_potential(self.scores))

    @layer
    def branch_scores(self) -> DataFrame:
        from kinfold.operators import scoring

        return scoring.branch_scores(self.weighted)

    @layer
    def integrity(self) -> DataFrame:
        from kinfold.operators import scoring

        return scoring.integrity_priority(self.signals)

    @layer
    def narrative(self) -> DataFrame:
        from kinfold.operators import scoring

        return scoring.narrative_priority(self.signals)

    @layer
    def fire_rates(self) -> DataFrame:
        from kinfold.operators import calibration

        return calibration.signal_fire_rates(self.signals_long)

    @layer
    def cousins(self) -> DataFrame:
        from kinfold.operators import pedigree

        return pedigree.cousin_coverage(self.depth, self.relationships, self.branches)

    @layer
    def ancestor_coverage(self) -> DataFrame:
        from kinfold.operators import pedigree

        return pedigree.ancestor_coverage(self.depth, self.life, self.branches, self.coverage, self.fact_summary,
                                          self.person_dna)
