"""Collapse repeated rows to counts and expand them back, spread over tasks.

Exact copies carry no information beyond their number, so operators that
would otherwise send every copy of a heavy row to one task work on
(row, copies) instead and expand at the end. Expansion emits one row per
chunk of at most ``chunk_rows`` copies, shuffles the chunks by content and
chunk index, and expands each chunk in its own task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_CHUNK_ROWS = 100_000


def expand_copies(df: DataFrame, copies: str, chunk_rows: int = DEFAULT_CHUNK_ROWS,
                  ordinal: str | None = None) -> DataFrame:
    """Repeat each row ``copies`` times and drop the count column.

    With ``ordinal``, each copy also gets its number 0..copies-1 in that column.
    """
    cols = [c for c in df.columns if c != copies]
    single = df.where(F.col(copies) == 1)
    single = single.select(*cols, F.lit(0).cast("bigint").alias(ordinal)) if ordinal else single.select(*cols)
    many = df.where(F.col(copies) > 1)
    chunks = many.select("*", F.explode(F.sequence(F.lit(0).cast("bigint"),
                                                   F.ceil(F.col(copies) / F.lit(chunk_rows)) - 1)).alias("_chunk"))
    size = F.least(F.lit(chunk_rows).cast("bigint"), F.col(copies) - F.col("_chunk") * F.lit(chunk_rows))
    spread = chunks.repartition(F.xxhash64(*[F.col(c) for c in cols], F.col("_chunk")))
    expanded = spread.select(*cols, "_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), size - 1)).alias("_i"))
    if ordinal:
        expanded = expanded.select(*cols, (F.col("_chunk") * F.lit(chunk_rows) + F.col("_i")).alias(ordinal))
    else:
        expanded = expanded.select(*cols)
    return single.unionByName(expanded)


def content_hash(cols: list[str]) -> Column:
    """A deterministic 64-bit hash of a row's columns (NULLs included)."""
    return F.xxhash64(*[F.col(c) for c in cols])
