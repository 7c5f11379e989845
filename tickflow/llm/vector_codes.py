"""Compress vectors to a byte per part by product quantisation with ball k-means.

Each part of a vector is coded by the nearest entry of that part's codebook. The parts
coded by one entry form a ball around it. Only entries nearer to it than the ball's
diameter can take parts from it; these are its neighbours. Parts in the ball's stable
core, nearer to the entry than half of the way to any other, stay without a look. The
rest lie in rings: how far a part is from its entry tells how many of the neighbours,
nearest first, it must be compared with. The result is that of comparing every part
with every entry, in whole numbers.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm.shared import map_batches, stored

#: Beyond this size of a whole component, sums of squares could overflow.
_LARGEST = 1 << 28


@dataclass
class Codebooks:
    """Entries by part, number and place within the part: whole numbers."""

    entries: np.ndarray

    def digest(self) -> str:
        """SHA-256 of all components as decimal text."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()

    def assign(self, parts: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest entry of every part (row, part, place) and its squared distance; ties go to the lower number.

        ``codes`` says in which entry's ball each part is so far.
        """
        rows, positions, width = parts.shape
        size = self.entries.shape[1]
        between = ((self.entries[:, :, None] - self.entries[:, None]) ** 2).sum(3)
        np.einsum("pii->pi", between)[:] = -1
        nearest = np.argsort(between, axis=2, kind="stable")  # the entry itself comes first
        far = np.take_along_axis(between, nearest, 2).reshape(-1, size)
        nearest, entries = nearest.reshape(-1, size), self.entries.reshape(-1, width)
        points = parts.reshape(-1, width)
        base = np.tile(np.arange(positions) * size, rows)
        ball = base + codes.reshape(-1).astype(np.int64)
        best_code, best = ball - base, ((points - entries[ball]) ** 2).sum(1)
        reach = 4 * best  # an entry farther than twice the distance can't be nearer
        radius = np.zeros(len(entries), np.int64)
        np.maximum.at(radius, ball, reach)
        neighbours = (far <= radius[:, None]).sum(1)
        active = np.flatnonzero((size > 1) & (far[ball, min(1, size - 1)] <= reach))
        for ring in range(1, size):
            active = active[neighbours[ball[active]] > ring]
            active = active[far[ball[active], ring] <= reach[active]]
            if not len(active):
                break
            code = nearest[ball[active], ring]
            distance = ((points[active] - entries[base[active] + code]) ** 2).sum(1)
            better = (distance < best[active]) | (distance == best[active]) & (code < best_code[active])
            best[active[better]], best_code[active[better]] = distance[better], code[better]
        return best_code.reshape(rows, positions), best.reshape(rows, positions)


def _rows(column: pa.Array, width: int, kind: type = np.int64) -> np.ndarray:
    """An Arrow column of equally long lists as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(-1, width)


def whole_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """Vectors as whole numbers: rows (vec_id, label, whole), components scaled and rounded down.

    Left out are rows without ``vec_id`` and vectors that are null, empty or hold null or
    non-finite components. Without a column ``label``, it is null.
    """
    label = F.col("label") if "label" in vectors.columns else F.lit(None).cast("string")
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), label.alias("label"), F.col("embedding").cast("array<double>").alias("v"))
    usable = rows.where("vec_id is not null and size(v) > 0").where(~F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
    return usable.select("vec_id", "label", F.transform("v", lambda x: F.floor(x * scale).cast("int")).alias("whole"))


def compress(vectors: DataFrame, positions: int = 16, size: int = 64, rounds: int = 2, scale: int = 256) -> tuple[DataFrame, Codebooks]:
    """Code every usable vector: rows (vec_id, label, codes, error) and the codebooks.

    Codebooks start as the parts of the ``size`` rows with the smallest ``vec_id`` (of
    equal ones, the smallest vector). In each round every part goes to its nearest
    entry and every entry to the rounded-down mean of its parts; unused ones stay. Then
    all parts are assigned once more; ``error`` is the sum of their squared distances.
    Repeated rows are coded alike and each count in the means. All vectors must be of
    one length, a multiple of ``positions``. An empty table gives no rows and empty
    codebooks.
    """
    spark = vectors.sparkSession
    whole = whole_vectors(vectors, scale)
    first = [row["whole"] for row in whole.orderBy("vec_id", "whole").limit(size).collect()]
    length = len(first[0]) if first else positions
    if length % positions:
        raise ValueError(f"vectors of {length} components can't be cut into {positions} equal parts")
    width = length // positions
    books = Codebooks(np.array(first, np.int64).reshape(-1, positions, width).transpose(1, 0, 2))
    label = whole.schema["label"].dataType.simpleString()
    schema = f"vec_id long, label {label}, whole array<int>, codes array<short>, error long"

    def assigned(rows: DataFrame, books: Codebooks) -> DataFrame:
        shared = spark.sparkContext.broadcast(books)

        def assign(batch: dict) -> dict:
            if len(batch["whole"]) and set(np.diff(batch["whole"].offsets.to_numpy())) != {length}:
                raise ValueError("vectors have different lengths")
            parts = _rows(batch["whole"], length).reshape(-1, positions, width)
            if parts.size and np.abs(parts).max() >= _LARGEST:
                raise ValueError(f"components must be smaller than {_LARGEST // scale}")
            # At the start all parts are in the ball of the first entry.
            codes = _rows(batch["codes"], positions) if "codes" in batch else np.zeros((len(parts), positions), np.int64)
            codes, errors = shared.value.assign(parts, codes) if len(parts) else (codes, codes)
            listed = pa.ListArray.from_arrays(np.arange(len(codes) + 1, dtype=np.int32) * positions, codes.astype(np.int16).ravel())
            return {"vec_id": batch["vec_id"], "label": batch["label"], "whole": batch["whole"], "codes": listed, "error": errors.sum(1)}

        return map_batches(rows, assign, schema)

    def sums(batch: dict) -> dict:
        parts = _rows(batch["whole"], length).reshape(-1, width)
        entry = (_rows(batch["codes"], positions) + np.arange(positions) * size).ravel()
        total = np.zeros((positions * size, width), np.int64)
        np.add.at(total, entry, parts)
        number = np.bincount(entry, minlength=positions * size)
        used = np.flatnonzero(number)
        return {"entry": used, "n": number[used], "total": pa.array(list(total[used]), pa.list_(pa.int64()))}

    rows = whole
    for _ in range(rounds):
        rows = stored(assigned(rows, books), "codes")
        partial = map_batches(rows.select("whole", "codes"), sums, "entry int, n long, total array<long>")
        means = partial.groupBy("entry").agg(F.sum("n").alias("n"), *[F.sum(F.get("total", F.lit(i))).alias(f"t{i}") for i in range(width)])
        entries = books.entries.copy()
        for entry, n, *total in means.collect():  # at most a row per entry
            entries[entry // size, entry % size] = np.array(total, np.int64) // n
        books = Codebooks(entries)
    return stored(assigned(rows, books).drop("whole"), "codes"), books


def with_label_error(coded: DataFrame) -> DataFrame:
    """Add ``label_error``, the sum of ``error`` over the rows with an equal ``label``, nulls together."""
    totals = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "_label")
    return coded.join(totals, F.col("label").eqNullSafe(F.col("_label"))).drop("_label")
