"""Nearest neighbours by inner product with an adaptive dimension scan.

Vectors are put in lists by their nearest centre, and a query looks into the lists
with the nearest centres. One more component makes all vectors equally long, so the
largest inner product is the smallest distance. After a random rotation any few
components estimate a distance; they are read in blocks, and a candidate is
abandoned once a hypothesis test says that its whole distance can't be among the
best. Those left are scored on the original vectors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.llm.shared import map_batches, stored
from tickflow.llm.vectors import matrix, unit, usable_vectors
from tickflow.session import ship_package

_COLUMNS = 16
#: Deviations by which an estimated distance must exceed the limit to be abandoned.
_SURE = 2.1


@dataclass
class Index:
    """Centres of the lists and the rotation, fitted on a sample; ``probes`` lists reach the recall aimed at.

    ``known`` holds the sample itself: the best of it bound each query's distances.
    """

    longest: float
    rotation: np.ndarray
    centres: np.ndarray
    probes: int
    known: np.ndarray

    def place(self, rows: np.ndarray) -> np.ndarray:
        """Vectors to search, extended to equal length and rotated."""
        rows = rows / self.longest
        rest = np.sqrt(np.maximum(0, 1 - (rows**2).sum(1)))
        return np.column_stack([rows, rest]) @ self.rotation

    def aim(self, rows: np.ndarray) -> np.ndarray:
        """Queries, rotated alike."""
        return np.column_stack([unit(rows), np.zeros(len(rows))]) @ self.rotation

    def limits(self, aimed: np.ndarray, k: int) -> np.ndarray:
        """Distance within which each query has ``k`` vectors besides itself."""
        if len(self.known) <= k:
            return np.full(len(aimed), np.inf)
        parts = [aimed[i : i + 256].astype(np.float32) @ self.known.T for i in range(0, len(aimed), 256)]
        best = [-np.partition(-part, k, 1)[:, k] for part in parts]
        return 2 - 2 * np.concatenate([np.zeros(0), *best])


def fit_index(rows: np.ndarray, longest: float, lists: int, recall: float, k: int, seed: int = 7) -> Index:
    """Fit centres by k-means on a sample and measure how many lists a query must look into."""
    random = np.random.default_rng(seed)
    rotation = np.linalg.qr(random.standard_normal((rows.shape[1] + 1,) * 2))[0]
    index = Index(longest, rotation, np.zeros((1, len(rotation))), 1, np.zeros((0, len(rotation))))
    placed = index.place(rows)
    index.known = placed.astype(np.float32)
    centres = placed[random.choice(len(placed), min(lists, len(placed)), replace=False)]
    for _ in range(8):
        home = (placed @ centres.T - (centres**2).sum(1) / 2).argmax(1)
        sizes = np.bincount(home, minlength=len(centres))
        sums = np.stack([np.bincount(home, column, len(centres)) for column in placed.T], 1)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    index.centres = centres
    home = (placed @ centres.T - (centres**2).sum(1) / 2).argmax(1)
    asked = random.choice(len(rows), min(300, len(rows)), replace=False)
    near = np.argsort(-(rows[asked] @ rows.T), 1)[:, : k + 1]
    aimed = index.aim(rows[asked])
    order = np.argsort(np.argsort(-(aimed @ centres.T - (centres**2).sum(1) / 2), 1), 1)
    needed = np.take_along_axis(order, home[near], 1)
    index.probes = int(np.quantile(needed, recall)) + 1
    return index


def _scan(
    ids: np.ndarray, rows: np.ndarray, asking: np.ndarray, queries: np.ndarray, limit: np.ndarray, index: Index, k: int
):
    """The ``k`` best of ``rows`` for each query: positions of queries and rows, and scores.

    ``limit`` is a distance that each query's ``k`` nearest vectors don't exceed.
    """
    placed, aimed = index.place(rows), index.aim(queries)
    width = placed.shape[1]
    own = asking[:, None] == ids
    # The first vectors are measured in full and may lower the limits.
    first = 2 - 2 * aimed @ placed[: 8 * k].T
    first[own[:, : 8 * k]] = np.inf
    if first.shape[1] >= k:
        limit = np.minimum(limit, np.partition(first, k - 1, 1)[:, k - 1])
    limit = np.maximum(limit, 0) + 1e-5  # distances of copies differ from 0 by rounding
    squares = lambda m, at: (m[:, at] ** 2).sum(1)
    allowed = lambda: limit * ((1 + _SURE / np.sqrt(seen)) ** 2 if seen < width else 1 + 1e-6) * seen / width
    alive, partial, seen = ~own, np.zeros(own.shape), 0
    # While many candidates are left, a block of columns is read for all of them at once.
    while seen < width and alive.mean() > 0.05:
        at = slice(seen, seen + _COLUMNS)
        partial += squares(aimed, at)[:, None] + squares(placed, at) - 2 * aimed[:, at] @ placed[:, at].T
        seen = min(seen + _COLUMNS, width)
        alive &= partial <= allowed()[:, None]
    q, v = np.nonzero(alive)
    partial = partial[q, v]
    while seen < width and len(q):
        at = slice(seen, seen + _COLUMNS)
        partial = partial + squares(aimed, at)[q] + squares(placed, at)[v] - 2 * np.einsum("ij,ij->i", aimed[q, at], placed[v, at])
        seen = min(seen + _COLUMNS, width)
        alive = partial <= allowed()[q]
        q, v, partial = q[alive], v[alive], partial[alive]
    # The best of those measured in full stay, so that a query never ends with too few.
    sure = np.argsort(first, 1)[:, :k]
    kept = (np.arange(len(first))[:, None] * len(rows) + sure)[np.isfinite(np.take_along_axis(first, sure, 1))]
    q, v = np.divmod(np.union1d(q * len(rows) + v, kept), len(rows))
    score = np.einsum("ij,ij->i", queries[q], rows[v])
    order = np.lexsort((ids[v], -score, q))
    q, v, score = q[order], v[order], score[order]
    best = np.arange(len(q)) - np.searchsorted(q, q) < k
    return q[best], v[best], score[best]


def nearest(
    vectors: DataFrame, queries, k: int = 20, recall: float = 0.97, sample: int = 20_000, block: int = 2_048
) -> DataFrame:
    """The ``k`` nearest of all other vectors for each row that satisfies ``queries``, a condition on ``id``.

    Returns (query_id, rank, vec_id, score) with the inner product as score, largest
    first, ties to the smaller id. The index is fitted on at most about ``sample``
    vectors so that ``recall`` of the neighbours lie in the lists looked into; every
    vector is indexed. Vectors that ``usable_vectors`` leaves out take no part. A
    ``vec_id`` should not repeat; repeated rows come out repeatedly.
    """
    spark = vectors.sparkSession
    rows, dimensions = usable_vectors(vectors)
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    total, longest = rows.agg(F.count("*"), F.max(norm)).first()
    schema = "query_id long, rank int, vec_id long, score double"
    if not total:
        return spark.createDataFrame([], schema)
    chance = F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < (1 << 20) * min(1.0, sample / total)
    picked = rows.where(chance).limit(2 * sample).toPandas()["vector"]
    fitted = np.stack(picked).astype(float) if len(picked) else np.stack(rows.limit(1).toPandas()["vector"]).astype(float)
    lists = min(4_096, max(64, total // 16_384))
    shared = spark.sparkContext.broadcast(fit_index(fitted, longest, lists, recall, k))

    def home(batch: dict) -> dict:
        index, placed = shared.value, shared.value.place(matrix(batch["vector"], dimensions))
        near = (placed @ index.centres.T - (index.centres**2).sum(1) / 2).argmax(1)
        return {"id": batch["id"], "vector": batch["vector"], "list": near}

    def probe(batch: dict) -> dict:
        index, aimed = shared.value, shared.value.aim(matrix(batch["vector"], dimensions))
        near = np.argsort(-(aimed @ index.centres.T - (index.centres**2).sum(1) / 2), 1)[:, : index.probes]
        lists = pa.array(list(near.astype(np.int32)), pa.list_(pa.int32()))
        return {"id": batch["id"], "vector": batch["vector"], "limit": index.limits(aimed, k), "lists": lists}

    held = stored(map_batches(rows, home, "id long, vector array<float>, list int"), "lists")
    asked = map_batches(rows.where(queries), probe, "id long, vector array<float>, limit double, lists array<int>")
    asked = stored(asked.select("id", "vector", "limit", F.explode("lists").alias("list")), "probes")
    # Lists and their queries meet in blocks, each block of one with each of the other.
    blocks = [df.groupBy("list").agg(F.ceil(F.count("*") / block).alias(n)) for df, n in ((held, "v"), (asked, "q"))]
    blocks = F.broadcast(blocks[0].join(blocks[1], "list"))  # a row per list, at most 4,096
    part = lambda n: F.pmod(F.xxhash64("id"), F.col(n))
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    left = asked.join(blocks, "list").withColumn("qb", part("q")).withColumn("vb", each("v")).drop("q", "v")
    right = held.join(blocks, "list").withColumn("vb", part("v")).withColumn("qb", each("q")).drop("q", "v")

    def search(asking: pa.Table, found: pa.Table) -> pa.Table:
        ids, asks = found["id"].to_numpy(), asking["id"].to_numpy()
        q, v, score = np.zeros(0, int), np.zeros(0, int), np.zeros(0)
        if len(ids) and len(asks):
            rows, queries = matrix(found["vector"], dimensions), matrix(asking["vector"], dimensions)
            q, v, score = _scan(ids, rows, asks, queries, asking["limit"].to_numpy(), shared.value, k)
        return pa.table({"query_id": asks[q], "vec_id": ids[v], "score": score})

    ship_package(spark)
    keys = ["list", "qb", "vb"]
    pairs = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
