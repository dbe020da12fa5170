"""Small Column helpers shared by the operators (all JVM-side expressions)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sha256_hex(c: str | Column) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 text."""
    return F.sha2(col(c), 256)


def blank_to_null(c: str | Column) -> Column:
    c = col(c)
    return F.when(F.trim(c) == "", F.lit(None)).otherwise(c)


def norm_text(c: str | Column) -> Column:
    """Lower-case and trim, for comparisons that ignore case and outer spaces."""
    return F.lower(F.trim(col(c)))


def first_by_line(tag: str, value: str | Column, tag_col: str = "tag", line_col: str = "line_no") -> Column:
    """Aggregate: `value` of the lowest-`line_no` row whose tag equals `tag` (NULL if none)."""
    v = col(value)
    return F.min(F.when(F.col(tag_col) == tag, F.struct(F.col(line_col).alias("l"), v.alias("v")))).getField("v")


def greatest_of(tag: str, value: str | Column, tag_col: str = "tag") -> Column:
    """Aggregate: greatest `value` (string order) among rows whose tag equals `tag`."""
    return F.max(F.when(F.col(tag_col) == tag, col(value)))


def ratio_or_one(x: str | Column, prev: str | Column) -> Column:
    """x / prev, or 1 when prev is NULL or 0 (or x is NULL)."""
    x, prev = col(x), col(prev)
    return F.when(prev.isNull() | (prev == 0) | x.isNull(), F.lit(1.0)).otherwise(x.cast("double") / prev)


def year_prefix(c: str | Column) -> Column:
    """First four-digit run read as a year (int), NULL when absent."""
    return F.nullif(F.regexp_extract(col(c).cast("string"), r"([0-9]{4})", 1), F.lit("")).try_cast("int")


def leading_year(c: str | Column) -> Column:
    """The first four characters as a year when they are digits, else NULL."""
    s = F.trim(col(c).cast("string"))
    return F.when(s.rlike(r"^[0-9]{4}"), F.substring(s, 1, 4).cast("int"))


def select_columns(df: DataFrame, spec: str) -> DataFrame:
    """Project and cast to a 'name type, name type' column list."""
    out = []
    for part in spec.split(","):
        name, typ = part.strip().split(" ", 1)
        out.append(F.col(name).cast(typ.strip()).alias(name))
    return df.select(*out)


# Row bound under which a per-file or per-tree lookup table is broadcast to every task.  Such tables grow
# with the number of files or trees, never with the number of lines, and at this bound stay near 100 MB.
BROADCAST_MAX_ROWS = 1_000_000


def bounded_broadcast(small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """`small` marked for broadcast when it has at most `max_rows` rows, else unchanged.

    The count is one cheap job over a table keyed by file or tree.  Beyond the bound the join stays a
    shuffle join, which adaptive execution splits when one key (one very large file) is skewed.
    """
    return F.broadcast(small) if small.count() <= max_rows else small
