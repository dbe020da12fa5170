"""Reference SQL for queries whose result is fixed exactly, used to check the Spark plans.

Each `sql/<query>.sql` file states one query over the raw tables (registered as
views under their table names) in plain SQL for an embedded engine.  A
`{{name}}` placeholder stands for the whole SQL of another query, so shared
steps are written once.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_PLACEHOLDER = re.compile(r"\{\{(\w+)\}\}")


# Functions the tests register in their embedded engine; SQL using them is for the tests only.
TEST_FUNCTIONS = ("nfkd(",)


def reference_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def portable_names() -> list[str]:
    """Queries whose SQL runs on a plain engine, with no test-registered function."""
    return [n for n in reference_names() if not any(f in reference_sql(n) for f in TEST_FUNCTIONS)]


def _body(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    lines = [ln for ln in text.splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def reference_sql(name: str) -> str:
    """The SQL of `name` as one statement, in which every query that it uses is worked out once."""
    *used, (_, final) = reference_steps(name)
    if not used:
        return final
    return "WITH " + ",\n".join(f"ref_{step} AS MATERIALIZED ({sql})" for step, sql in used) + f"\nSELECT * FROM ({final})"


def reference_steps(name: str) -> list[tuple[str, str]]:
    """(query, SQL) for `name` and every query it uses, dependencies first.

    In each step's SQL a placeholder reads the result of an earlier step from a
    table named ``ref_<query>``, so an engine can compute each shared step once.
    """
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in _PLACEHOLDER.findall(_body(n)):
            visit(dep)
        if n not in order:
            order.append(n)

    visit(name)
    return [(n, _PLACEHOLDER.sub(lambda m: f"SELECT * FROM ref_{m.group(1)}", _body(n))) for n in order]
