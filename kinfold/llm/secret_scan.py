"""Find credentials in texts with one pass of a combined automaton."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinfold.llm.automaton import Automaton, compile_patterns
from kinfold.llm.texts import Texts, id_and_text, quoted, slabs, together


@dataclass(frozen=True)
class Rule:
    """A pattern whose last group, a repeated set of characters, must match `least` characters or more.

    What `tail`, a regular expression of Python, matches right behind it belongs to the match.
    """

    kind: str
    pattern: str
    least: int
    ignore_case: bool = False
    tail: str = ""


#: What follows the first line of a private key: all up to its last line or, in a text that lacks
#: that line, the key's own headers and its base64 lines, also if line ends are escaped or became spaces.
KEY_BODY = (
    r"(?:[^-]|-(?!----))*+-----END\x20[A-Z\x20]*PRIVATE\x20KEY-----"
    r"|(?:(?:\s|\\[nr])*+(?:(?:Proc-Type|DEK-Info):\x20*[^\s\\]++|[A-Za-z0-9+/=]{24,}+|[A-Za-z0-9+/=]++(?=[\x20\t\r]*+(?:\n|\\|\Z))))*+"
)


#: Public formats of credentials.
RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, True),
    Rule("access", r"AKIA([A-Z0-9]+)", 14),
    Rule("hex", r"([0-9a-f]+)", 16),
    Rule("github", r"gh[oprsu]_([A-Za-z0-9]+)", 36),
    Rule("slack", r"xox[abprs]-([A-Za-z0-9-]+)", 20),
    Rule("google", r"AIza([A-Za-z0-9_-]+)", 35),
    Rule("payment", r"[rs]k_live_([A-Za-z0-9]+)", 16),
    Rule("private_key", r"-----BEGIN\x20([A-Z]+\x20)*PRIVATE\x20KEY(-+)", 5, tail=KEY_BODY),
)

SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """doc_id and `secrets`: kind, start and end of every match, by start, then in the order of the rules.

    Matches of one rule are the leftmost ones that don't overlap, each as long
    as it can be; those whose last group is too short are left out.  Offsets
    count code points, the end is exclusive.  A null or empty text has an empty
    list.  Every row gives one row, repeated rows and rows without a doc_id
    included.
    """
    scan = _scanner(rules)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slabs(batches):
            found: list[list[tuple]] = [[] for _ in range(len(texts))]
            for i, spans in scan(texts):
                text = texts.data[texts.bounds[i] : texts.bounds[i + 1]]
                place = np.cumsum((text & 0xC0) != 0x80)
                points = [0, *place.tolist()]
                found[i] = [{"kind": rules[r].kind, "start": points[a], "end": points[b]} for a, r, b in spans]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "secrets": pa.array(found, _SPANS)})

    return id_and_text(docs).mapInArrow(find, f"doc_id long, secrets {SPANS}")


def redact(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The same rows and columns, with each secret in `text` replaced by its kind in angle brackets.

    Null and empty texts stay as they are.
    """
    scan = _scanner(rules)

    def hide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slabs(batches):
            changed = batch.column("text").to_pylist()
            for i, spans in scan(texts):
                text, kept, at = texts.text(i), [], 0
                for a, r, b in spans:
                    if a >= at:
                        kept += [text[at:a], f"<{rules[r].kind}>".encode()]
                    at = max(at, b)
                changed[i] = b"".join([*kept, text[at:]]).decode()
            yield pa.record_batch([pa.array(changed, pa.string()), batch.column("row")], ["text", "row"])

    rows = docs.select(F.col("text").cast("string").alias("text"), together([name for name in docs.columns if name != "text"]).alias("row"))
    hidden = rows.mapInArrow(hide, rows.schema)
    return hidden.select(*("text" if name == "text" else F.col(f"row.{quoted(name)}") for name in docs.columns))


def _scanner(rules: tuple[Rule, ...]):
    automaton = compile_patterns((rule.pattern, rule.ignore_case) for rule in rules)
    exact = [re.compile(rule.pattern.encode(), re.IGNORECASE * rule.ignore_case) for rule in rules]
    tails = [re.compile(rule.tail.encode()) if rule.tail else None for rule in rules]

    def scan(texts: Texts) -> Iterator[tuple[int, list[tuple[int, int, int]]]]:
        """Texts with secrets: index, and start byte, rule and end byte of each match."""
        states = automaton.states(texts.data, texts.bounds)
        idle = None
        for i, places in _candidates(automaton, rules, states, texts):
            idle = np.flatnonzero(states == 0) if idle is None else idle
            low, high = texts.bounds[i], texts.bounds[i + 1]
            spans, searched = set(), set()
            whole = texts.text(i) if any(tails[r] for r, _ in places) else b""
            for r, at in places:
                before, after = np.searchsorted(idle, (at, at))
                a = max(low, idle[before - 1] + 1) if before else low
                b = min(high, idle[after]) if after < len(idle) else high
                if (r, a) in searched:  # one search finds all matches of a stretch
                    continue
                searched.add((r, a))
                for m in exact[r].finditer(texts.data[a:b].tobytes()):
                    if m.end(m.lastindex) - m.start(m.lastindex) >= rules[r].least:
                        end = int(a - low) + m.end()
                        spans.add((int(a - low) + m.start(), r, tails[r].match(whole, end).end() if tails[r] else end))
            if spans:
                yield i, sorted(spans)

    return scan


def _candidates(automaton: Automaton, rules: tuple[Rule, ...], states: np.ndarray, texts: Texts) -> Iterator[tuple[int, set]]:
    """Texts with `least` bytes in a row at each of which a rule's match can end: where the last group is long enough.

    No match crosses a byte after which the automaton is idle, so the span of a
    match is settled between two such bytes.
    """
    found: dict[int, set] = {}
    for r, rule in enumerate(rules):
        if not automaton.hits[r].any():
            continue
        run, length = automaton.hits[r][states], 1
        while length < rule.least and run.any():
            step = min(length, rule.least - length)
            run, length = run[step:] & run[: max(len(run) - step, 0)], length + step
        at = np.flatnonzero(run)
        owners = np.searchsorted(texts.bounds, at, "right") - 1
        new = np.diff(at, prepend=-2) + np.diff(owners, prepend=0) > 1
        for i, place in zip(owners[new], at[new]):
            found.setdefault(int(i), set()).add((r, int(place)))
    yield from sorted(found.items())
