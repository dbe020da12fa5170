"""Bring every row of a stated set of vectors together with every row of another, in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def met(asking: DataFrame, held: DataFrame, blocks: tuple[int, int], work: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Results of `work` on each pair of a block of `asking` and a block of `held`, dealt by vec_id.

    `blocks` says how many blocks there are of each.  Each pair is a unit of work of its own.
    """

    def dealt(rows: DataFrame, own: int) -> DataFrame:
        names = ("asking_block", "held_block")
        rows = rows.withColumn(names[own], F.pmod(F.xxhash64("vec_id"), F.lit(blocks[own])).cast("int"))
        return rows.withColumn(names[1 - own], F.explode(F.sequence(F.lit(0), F.lit(blocks[1 - own] - 1)))).groupBy(*names)

    return dealt(asking, 0).cogroup(dealt(held, 1)).applyInArrow(work, schema)


def number(rows: DataFrame, size: int) -> int:
    """How many blocks of about `size` rows a table makes."""
    return -(-rows.count() // size) or 1
