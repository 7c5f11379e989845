"""Pack documents into training sequences by best fit with large-item matching.

Pieces above a third of the capacity fit at most twice into a sequence, so they
are matched in pairs, the largest with the largest partner that fits. Smaller
pieces then go, largest first, into the tightest gap left. The plan needs only
the number of pieces of each length, at most ``capacity`` numbers whatever the
size of the corpus; every piece then finds its place by its rank among the
pieces of its length.
"""

from __future__ import annotations

import zlib
from array import array
from bisect import bisect_left, bisect_right, insort
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.llm.shared import map_batches, stored
from tickflow.llm.tokens import encode_text, encoder, shared_vocabulary

#: The id that ends each document.
END = 0


def document_pieces(docs: DataFrame, capacity: int, vocabulary: str | None, tokens: bool) -> DataFrame:
    """Tokenise each text, end it with ``END`` and cut what exceeds ``capacity``."""
    ranks = shared_vocabulary(docs.sparkSession, vocabulary)

    def cut(batch: dict) -> dict:
        encode = partial(encode_text, encoder(ranks.value))
        columns = {n: [] for n in ("doc_id", "piece", "start", "length", "ids_crc32")}
        ids_of = []
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            ids = array("I", encode(text.as_py() or ""))
            ids.append(END)
            first = len(ids) % capacity or capacity
            starts = [0, *range(first, len(ids), capacity)]
            for piece, (start, end) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                part = ids[start:end]
                row = (doc_id, piece, start, end - start, zlib.crc32(np.asarray(part, "<u4").tobytes()))
                for column, value in zip(columns.values(), row):
                    column.append(value)
                if tokens:
                    ids_of.append(np.asarray(part, np.int32))
        if tokens:
            ends = np.cumsum([0, *map(len, ids_of)], dtype=np.int32)
            flat = np.concatenate(ids_of) if ids_of else np.zeros(0, np.int32)
            columns["tokens"] = pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))
        return columns

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", tokens array<int>" * tokens
    return map_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), cut, schema)


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Where the pieces of each length go, in runs of like sequences.

    A run (length, first_rank, per_sequence, first_sequence, offset) places the
    pieces of ``length`` from ``first_rank`` on, ``per_sequence`` side by side from
    ``offset`` in one sequence after the other. ``counts`` has the pieces per length.
    """
    runs, placed, left = [], dict.fromkeys(counts, 0), {n: c for n, c in counts.items() if c}
    gaps: dict[int, list[tuple[int, int]]] = {}
    sizes: list[int] = []
    opened = 0

    def place(length, number, per, sequence, offset):
        runs.append((length, placed[length], per, sequence, offset))
        placed[length] += number
        left[length] -= number

    def leave(gap, sequence, number):
        if gap and number:
            if gap not in gaps:
                gaps[gap] = []
                insort(sizes, gap)
            gaps[gap].append((sequence, number))

    large = sorted(n for n in left if 3 * n > capacity)
    while large:
        length = large[-1]
        at = bisect_right(large, capacity - length) - 1
        if at == len(large) - 1 and left[length] == 1:
            at -= 1  # its only like is itself
        if at < 0:
            number = left[length]
            place(length, number, 1, opened, 0)
            leave(capacity - length, opened, number)
        else:
            other = large[at]
            number = left[length] // 2 if other == length else min(left[length], left[other])
            place(length, number, 1, opened, 0)
            place(other, number, 1, opened, length)
            leave(capacity - length - other, opened, number)
        opened += number
        large = [n for n in large if left[n]] if at >= 0 else large[:-1]

    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[length]:
            at = bisect_left(sizes, length)
            if at == len(sizes):
                number = -(-left[length] // (capacity // length))
                leave(capacity, opened, number)
                opened += number
                continue
            gap = sizes[at]
            sequence, number = gaps[gap].pop()
            if not gaps[gap]:
                del gaps[gap], sizes[at]
            per = gap // length
            full, rest = divmod(min(left[length], per * number), per)
            if full:
                place(length, full * per, per, sequence, capacity - gap)
                leave(gap - per * length, sequence, full)
            if rest:
                place(length, rest, rest, sequence + full, capacity - gap)
                leave(gap - rest * length, sequence + full, 1)
            leave(gap, sequence + full + bool(rest), number - full - bool(rest))
    return runs


def pack_documents(
    docs: DataFrame, capacity: int = 2048, vocabulary: str | None = None, tokens: bool = False
) -> DataFrame:
    """Place every document in sequences of at most ``capacity`` tokens.

    Returns a row per piece: ``doc_id``, ``piece``, ``start`` (ids of the document
    before it), ``length``, ``ids_crc32`` (checksum of its little-endian 32-bit
    ids), ``sequence_id`` and ``offset`` in the sequence, without gaps; with
    ``tokens``, its ids too. Only documents longer than ``capacity`` are cut, and
    the first piece takes the remainder. A null or empty text is the end token
    alone. Repeated rows are packed once each. Other columns of ``docs`` are ignored.
    """
    pieces = stored(document_pieces(docs, capacity, vocabulary, tokens), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    # Ranks are counted in chunks, so that a frequent length spreads over many tasks.
    most = max(10_000, sum(counts.values()) // 50_000)
    chunks = F.lit([1 + counts.get(n, 0) // most for n in range(capacity + 1)])
    chunk = F.pmod(F.xxhash64("doc_id", "piece"), F.element_at(chunks, F.col("length").cast("int") + 1)).cast("int")
    chunked = pieces.withColumn("chunk", chunk)
    held = sorted(chunked.groupBy("length", "chunk").count().collect())
    keys = np.array([r["length"] << 32 | r["chunk"] for r in held], np.int64)
    before = np.cumsum([0] + [r["count"] for r in held])[:-1]
    first = {}
    for row, total in zip(held, before):
        first.setdefault(row["length"], total)
    before = np.array([total - first[r["length"]] for r, total in zip(held, before)], np.int64)
    runs = np.array(sorted(plan_sequences(counts, capacity)), np.int64).reshape(-1, 5)
    starts = runs[:, 0] << 48 | runs[:, 1]
    plan = docs.sparkSession.sparkContext.broadcast((keys, before, runs, starts))

    # Only these three numbers go to Python and back; the token ids stay where they are.
    @F.arrow_udf("sequence_id long, offset long")
    def locate(length: pa.Array, chunk: pa.Array, rank: pa.Array) -> pa.Array:
        keys, before, runs, starts = plan.value
        length, chunk, rank = (column.to_numpy(zero_copy_only=False) for column in (length, chunk, rank))
        rank = rank - 1 + before[np.searchsorted(keys, length << 32 | chunk)]
        _, at, per, sequence, offset = runs[np.searchsorted(starts, length << 48 | rank, "right") - 1].T
        sequence, offset = sequence + (rank - at) // per, offset + (rank - at) % per * length
        return pa.StructArray.from_arrays([pa.array(sequence), pa.array(offset)], ["sequence_id", "offset"])

    order = Window.partitionBy("length", "chunk").orderBy("doc_id", "piece", "ids_crc32")
    ranked = chunked.withColumn("rank", F.row_number().over(order).cast("long"))
    return ranked.withColumn("place", locate("length", "chunk", "rank")).select(*pieces.columns, "place.*")
