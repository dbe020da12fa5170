"""Python functions that run inside Spark tasks (Arrow batches, never per row).

This module is shipped to executors by value, so a job works whether or not the
package is installed on the worker machines.  It imports only the standard
library, NumPy, pandas and PyArrow.
"""

from __future__ import annotations

import hashlib
import sys
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fold_file_hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Stream sorted (file_id, line_no, row_hash) rows into one SHA-256 per file.

    Rows of a partition arrive sorted by file and line, so each file's running
    hash is updated in order and memory stays constant however large a file is.
    """
    cur_file = None
    cur_tree = None
    hasher = None
    count = 0
    done = []
    for b in batches:
        if b.empty:
            continue
        fids = b["file_id"].to_numpy()
        hashes = b["row_hash"].to_numpy()
        trees = b["tree_id"].to_numpy()
        # boundaries of runs of equal file_id
        starts = [0] + (np.flatnonzero(fids[1:] != fids[:-1]) + 1).tolist()
        ends = starts[1:] + [len(fids)]
        for s, e in zip(starts, ends):
            fid = fids[s]
            if fid != cur_file:
                if hasher is not None:
                    done.append((cur_tree, cur_file, count, hasher.hexdigest()))
                cur_file, cur_tree, hasher, count = fid, trees[s], hashlib.sha256(), 0
                hasher.update("||".join(hashes[s:e]).encode("utf-8"))
            else:
                hasher.update(("||" + "||".join(hashes[s:e])).encode("utf-8"))
            count += e - s
        if len(done) > 1000:
            yield pd.DataFrame(done, columns=["tree_id", "file_id", "line_count", "hash"])
            done = []
    if hasher is not None:
        done.append((cur_tree, cur_file, count, hasher.hexdigest()))
    if done:
        yield pd.DataFrame(done, columns=["tree_id", "file_id", "line_count", "hash"])



def nfkd(s: pd.Series) -> pd.Series:
    """Unicode NFKD form of each string (NULL stays NULL)."""
    return s.map(lambda v: None if v is None else unicodedata.normalize("NFKD", v))


def model_caller(model, key_cols: list[str], text_col: str):
    """Wrap a caller's per-request model function for mapInPandas; errors become rows."""
    module = sys.modules.get(getattr(model, "__module__", "") or "")
    if module is not None and module.__name__ not in ("__main__", "builtins"):
        try:
            cloudpickle.register_pickle_by_value(module)
        except Exception:
            pass

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = {c: [] for c in (*key_cols, "response", "error", "prompt_tokens", "output_tokens", "total_tokens")}
            for row in b.itertuples(index=False):
                rec = row._asdict()
                resp, err, usage = None, None, {}
                try:
                    r = model(rec[text_col])
                    if isinstance(r, dict):
                        resp = r.get("response")
                        usage = r
                    else:
                        resp = None if r is None else str(r)
                except Exception as e:  # a failed call is recorded, never raised
                    err = f"{type(e).__name__}: {e}"
                for c in key_cols:
                    out[c].append(rec[c])
                out["response"].append(resp)
                out["error"].append(err)
                for c in ("prompt_tokens", "output_tokens", "total_tokens"):
                    v = usage.get(c)
                    out[c].append(None if v is None else int(v))
            frame = pd.DataFrame(out)
            for c in ("prompt_tokens", "output_tokens", "total_tokens"):
                frame[c] = frame[c].astype("Int32")
            yield frame

    return call


def line_nester(event_tags: list[str], blocking_tags: list[str], continuation_tags: list[str]):
    """For applyInArrow over lines of whole records: finds the lines that each line is nested in and folds continuations."""

    def nest(lines: pa.Table) -> pa.Table:
        lines = lines.combine_chunks()
        record = pc.fill_null(lines["record_xref"], "").combine_chunks().dictionary_encode().indices.to_numpy()
        order = np.lexsort((pc.fill_null(lines["line_no"], -1).to_numpy(), record))
        lines, record = lines.take(order), record[order]
        level, at = lines["level"].to_numpy(), np.arange(len(order))
        rows_of = [np.flatnonzero(level == x) for x in np.unique(level)]

        # A line's parent is the nearest line before it, in its record, that has a lower level.
        parent = np.full(len(at), -1)
        for rows in rows_of[1:]:
            parent[rows] = np.maximum.accumulate(np.where(level < level[rows[0]], at, -1))[rows]
        record_start = np.maximum.accumulate(np.where(np.append(True, record[1:] != record[:-1]), at, 0))
        parent[parent < record_start] = -1

        def tagged(tags: list[str]) -> np.ndarray:
            return pc.is_in(lines["tag"], value_set=pa.array(tags)).to_numpy()

        def nearest(tags: list[str]) -> np.ndarray:
            """The line itself if it has one of the tags, else the nearest such line above it, else -1."""
            found = np.where(tagged(tags), at, -1)
            for rows in rows_of[1:]:
                rows = rows[(found[rows] < 0) & (parent[rows] >= 0)]
                found[rows] = found[parent[rows]]
            return found

        def above(found: np.ndarray) -> np.ndarray:
            return np.where(parent >= 0, found[parent], -1)

        def pick(column: str, rows: np.ndarray) -> pa.ChunkedArray:
            return lines[column].take(pa.array(rows, mask=rows < 0))

        text, continues = pc.fill_null(lines["value"], "").combine_chunks(), tagged(continuation_tags)
        pieces: dict[int, list[str]] = {}
        for row in np.flatnonzero(continues & (parent >= 0)).tolist():
            line_break = "\n" if lines["tag"][row].as_py() == "CONT" else ""
            pieces.setdefault(int(parent[row]), []).append(line_break + text[row].as_py())
        if pieces:
            owners = sorted(pieces)
            whole = pa.array([text[row].as_py() + "".join(pieces[row]) for row in owners], pa.string())
            text = pc.replace_with_mask(text, pa.array(np.isin(at, owners)), whole)

        event, source = nearest(event_tags), above(nearest(["SOUR"]))
        in_record = (source >= 0) & (level[source] == 0)
        nested = {
            "parent_line_no": pick("line_no", parent),
            "event_line_no": pick("line_no", event),
            "event_tag": pick("tag", event),
            "blocked": pa.array(above(nearest(blocking_tags)) >= 0),
            "note_root_line_no": pick("line_no", nearest(["NOTE"])),
            "source_root_line_no": pick("line_no", np.where(in_record, source, -1)),
            "citation_root_line_no": pick("line_no", np.where(in_record, -1, source)),
            "full_text": text,
        }
        for name, column in nested.items():
            lines = lines.append_column(name, column)
        return lines.filter(pa.array(~continues))

    return nest
