"""Keyed primitives: latest row per key, per-key row index, halo chunks.

``latest_by_key`` replaces ``ROW_NUMBER() = 1`` / ``DISTINCT ON``: an aggregate
of ``max_by(struct(...), struct(order))`` gets partial (map-side) aggregation,
so a hot key never gathers its rows in one task.

``row_index`` numbers the rows of every key without a window over the whole
key: rows are first counted per (key, time chunk) -- a small table -- and the
running sums of those counts give each chunk's offset, so the only full-data
window is partitioned by (key, time chunk), whose size the chunk span bounds.

``halo_chunks`` cuts each key's rows into chunks of a fixed row count and copies
the ``lookback`` rows before a chunk into it, so look-back windows partitioned
by (key, chunk) give the same values as a window over the whole key while the
work spreads over as many tasks as there are chunks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(items: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in items]


def latest_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    count_as: str | None = None,
) -> DataFrame:
    """One row per key: the row with the largest ``order`` (a lexicographic tuple).

    ``order`` should make the winner unique; when it does not, ties are broken by
    the remaining columns so the result is deterministic. ``count_as`` adds the
    number of rows the key had.
    """
    return _pick_by_key(df, keys, order, count_as, F.max_by)


def first_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    count_as: str | None = None,
) -> DataFrame:
    """One row per key: the row with the smallest ``order``."""
    return _pick_by_key(df, keys, order, count_as, F.min_by)


def _pick_by_key(df, keys, order, count_as, pick) -> DataFrame:
    others = [c for c in df.columns if c not in keys]
    payload = F.struct(*[F.col(c) for c in others])
    tiebreak = [F.col(c) for c in others if _orderable(df, c)]
    rank = F.struct(*(_cols(order) + tiebreak))
    aggs = [pick(payload, rank).alias("_row")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col(f"_row.{c}").alias(c) for c in others]
    if count_as:
        cols.append(F.col(count_as))
    return out.select(*cols)


def _orderable(df: DataFrame, name: str) -> bool:
    kind = df.schema[name].dataType.typeName()
    return kind not in ("map",)


def _key_list(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def row_index(
    df: DataFrame,
    keys: str | Sequence[str],
    order: str,
    chunk_span: int,
    index_as: str = "row_idx",
) -> DataFrame:
    """Add a 0-based index of each row within its key, by ``order`` (unique per key).

    ``chunk_span`` is the width, in units of ``order``, of the time chunks whose
    counts give the offsets; it bounds the rows any single window task sees.
    """
    keys = _key_list(keys)
    chunked = df.withColumn("_tchunk", F.floor(F.col(order) / F.lit(chunk_span)))
    counts = chunked.groupBy(*keys, "_tchunk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_tchunk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.select(
        *keys, "_tchunk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    in_chunk = Window.partitionBy(*keys, "_tchunk").orderBy(order)
    return (
        chunked.join(offsets, [*keys, "_tchunk"])
        .withColumn(index_as, (F.col("_offset") + F.row_number().over(in_chunk) - 1).cast("bigint"))
        .drop("_tchunk", "_offset")
    )


def _chunk_of(order: str, chunk: int | Column) -> Column:
    if isinstance(chunk, Column):
        return chunk
    return F.floor(F.col(order) / F.lit(chunk))


def previous_value(
    df: DataFrame,
    keys: str | Sequence[str],
    order: str,
    value: str,
    chunk_span: int | Column,
    out: str,
) -> DataFrame:
    """Add ``out`` = ``value`` of the previous row of the key by ``order``.

    Inside a time chunk this is ``lag``; the first row of a chunk takes the last
    value of the key's previous non-empty chunk from a small per-chunk table.
    """
    keys = _key_list(keys)
    chunked = df.withColumn("_tchunk", _chunk_of(order, chunk_span))
    lasts = chunked.groupBy(*keys, "_tchunk").agg(
        F.max_by(F.struct(F.col(value).alias("v")), F.col(order)).alias("_last")
    )
    by_chunk = Window.partitionBy(*keys).orderBy("_tchunk")
    carried = lasts.select(*keys, "_tchunk", F.lag("_last").over(by_chunk).alias("_carry"))
    in_chunk = Window.partitionBy(*keys, "_tchunk").orderBy(order)
    first = F.row_number().over(in_chunk) == 1
    return (
        chunked.join(carried, [*keys, "_tchunk"])
        .withColumn(out, F.when(first, F.col("_carry.v")).otherwise(F.lag(value).over(in_chunk)))
        .withColumn("_has_prev", ~first | F.col("_carry").isNotNull())
        .drop("_tchunk", "_carry")
    )


def running_sum(
    df: DataFrame,
    keys: str | Sequence[str],
    order: str,
    value: str | Sequence[str],
    chunk_span: int | Column,
    out: str | Sequence[str],
) -> DataFrame:
    """Add ``out`` = sum of ``value`` over the key's rows up to this one.

    Per-chunk sums (a small table) give each chunk's offset, and the window that
    adds the rows inside a chunk is bounded by the chunk. NaN propagates to all
    later rows; nulls are skipped as in SQL.
    """
    keys = _key_list(keys)
    values = [value] if isinstance(value, str) else list(value)
    outs = [out] if isinstance(out, str) else list(out)
    chunked = df.withColumn("_tchunk", _chunk_of(order, chunk_span))
    sums = chunked.groupBy(*keys, "_tchunk").agg(
        *[F.sum(v).alias(f"_s{i}") for i, v in enumerate(values)]
    )
    before = Window.partitionBy(*keys).orderBy("_tchunk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = sums.select(
        *keys, "_tchunk",
        *[F.coalesce(F.sum(f"_s{i}").over(before), F.lit(0)).alias(f"_o{i}") for i in range(len(values))],
    )
    upto = Window.partitionBy(*keys, "_tchunk").orderBy(order).rowsBetween(
        Window.unboundedPreceding, 0
    )
    out_df = chunked.join(offsets, [*keys, "_tchunk"])
    for i, (v, o) in enumerate(zip(values, outs)):
        out_df = out_df.withColumn(o, F.col(f"_o{i}") + F.sum(v).over(upto))
    return out_df.drop("_tchunk", *[f"_o{i}" for i in range(len(values))])


def halo_chunks(
    df: DataFrame, index: str, chunk_rows: int, lookback: int, lookahead: int = 0
) -> DataFrame:
    """Assign ``_chunk`` = index div chunk_rows and copy the rows a neighbouring
    chunk needs: the last ``lookback`` rows of a chunk into the next one and
    the first ``lookahead`` rows into the previous one, flagged ``_halo``.

    Windows partitioned by (key, ``_chunk``) and ordered by ``index`` then see
    ``lookback`` earlier and ``lookahead`` later rows of the key for every
    non-halo row; drop the halo rows after the window.
    """
    if lookback + lookahead >= chunk_rows:
        raise ValueError("chunk_rows must exceed lookback + lookahead")
    idx = F.col(index)
    chunk = F.floor(idx / F.lit(chunk_rows)).cast("bigint")
    pos = F.pmod(idx, F.lit(chunk_rows))

    def copy(c, halo):
        return F.struct(c.alias("c"), F.lit(halo).alias("h"))

    copies = F.array(copy(chunk, False))
    if lookback:
        copies = F.when(pos >= chunk_rows - lookback, F.array_append(copies, copy(chunk + 1, True))) \
            .otherwise(copies)
    if lookahead:
        copies = F.when((pos < lookahead) & (chunk > 0), F.array_append(copies, copy(chunk - 1, True))) \
            .otherwise(copies)
    return (
        df.withColumn("_copy", F.explode(copies))
        .withColumn("_chunk", F.col("_copy.c"))
        .withColumn("_halo", F.col("_copy.h"))
        .drop("_copy")
    )


def with_lookaround(
    df: DataFrame,
    keys: str | Sequence[str],
    order: str,
    columns,
    lookback: int,
    lookahead: int = 0,
    chunk_rows: int = 10_000,
    chunk_span: int = 86_400_000,
    index_as: str = "_idx",
) -> DataFrame:
    """Add window columns that look at most ``lookback`` rows back and
    ``lookahead`` rows ahead within each key, ordered by ``order``.

    ``columns(window, index)`` returns a mapping name -> Column built on the
    given window spec (partitioned by key and chunk, ordered by row index) and
    the row-index column (0 = the key's first row). The plan is a per-key row
    index, halo chunks and one window pass, so a key with a third of all rows
    still spreads over many tasks.
    """
    keys = _key_list(keys)
    indexed = row_index(df, keys, order, chunk_span, index_as=index_as)
    chunked = halo_chunks(indexed, index_as, chunk_rows, lookback, lookahead)
    w = Window.partitionBy(*keys, "_chunk").orderBy(index_as)
    cols = columns(w, F.col(index_as))
    return (
        chunked.withColumns(cols)
        .filter(~F.col("_halo"))
        .drop("_chunk", "_halo")
    )


def running_max(
    df: DataFrame,
    keys: str | Sequence[str],
    order: str,
    value: str,
    chunk_span: int | Column,
    out: str,
    exclusive: bool = False,
) -> DataFrame:
    """Add ``out`` = max of ``value`` over the key's rows up to this one (or
    strictly before it when ``exclusive``), computed in time chunks like
    ``running_sum``; ``keys`` may be empty for one global sequence."""
    keys = _key_list(keys)
    chunked = df.withColumn("_tchunk", _chunk_of(order, chunk_span))
    maxes = chunked.groupBy(*keys, "_tchunk").agg(F.max(value).alias("_m"))
    before = Window.partitionBy(*keys).orderBy("_tchunk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = maxes.select(*keys, "_tchunk", F.max("_m").over(before).alias("_carry"))
    upto = Window.partitionBy(*keys, "_tchunk").orderBy(order).rowsBetween(
        Window.unboundedPreceding, -1 if exclusive else 0
    )
    inner = F.max(value).over(upto)
    return (
        chunked.join(offsets, [*keys, "_tchunk"])
        .withColumn(out, F.greatest(F.col("_carry"), inner))
        .drop("_tchunk", "_carry")
    )
