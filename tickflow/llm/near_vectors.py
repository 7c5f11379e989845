"""Near-duplicate vectors by NN-descent.

Every vector keeps a list of its nearest neighbours known so far. Lists begin with
the best of random hyperplane buckets and improve by comparing the neighbours of
each vector with each other, until few change. Edges above the threshold join
vectors into groups. A list full of such edges can't show all, so the search is
repeated for neighbours in other groups, until no list is full of links and an audit
of some vectors against all others finds hardly any missing. Links within a group
are counted by comparing it in blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm.shared import components, map_batches, stored
from tickflow.llm.vectors import matrix, unit, usable_vectors
from tickflow.session import ship_package

_EDGE = "a long, b long, likeness double"


def _best(ids: np.ndarray, groups: np.ndarray, rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each row's ``k`` most similar others of other groups."""
    likeness = rows @ rows.T
    likeness[groups[:, None] == groups] = -2
    k = min(k, len(ids) - 1)
    near = np.argpartition(-likeness, k - 1, 1)[:, :k] if k > 0 else np.zeros((len(ids), 0), int)
    likeness = np.take_along_axis(likeness, near, 1).ravel()
    other = likeness > -2
    return np.repeat(ids, near.shape[1])[other], ids[near].ravel()[other], likeness[other]


def _first_lists(rows: DataFrame, total: int, dimensions: int, k: int, least: float, recall: float, block: int, seed: int) -> DataFrame:
    """Edges to the best neighbours within random buckets, large buckets being cut into blocks.

    There are as many tables of buckets as let vectors with a cosine of ``least``
    share one with a chance of ``recall``.
    """
    ship_package(rows.sparkSession)
    bits = max(1, int(np.log2(total / 32 + 1)))
    together = (1 - np.arccos(least) / np.pi) ** bits
    tables = int(np.ceil(np.log(1 - recall) / np.log(1 - together)))
    planes = np.random.default_rng(seed).standard_normal((dimensions, tables * bits))

    def codes(batch: dict) -> dict:
        sides = (matrix(batch["vector"], dimensions) @ planes > 0).reshape(-1, tables, bits)
        code = (sides * (1 << np.arange(bits))).sum(2) * tables + np.arange(tables)
        return {n: batch[n] for n in ("id", "component_id", "vector")} | {"codes": pa.array(list(code), pa.list_(pa.int64()))}

    coded = stored(map_batches(rows.select("id", "component_id", "vector"), codes, "id long, component_id long, vector array<float>, codes array<long>"), "codes")
    members = coded.select("id", "component_id", "vector", F.explode("codes").alias("code"))
    sizes = coded.select(F.explode("codes").alias("code")).groupBy("code").agg(F.ceil(F.count("*") / block).alias("n"))
    members = members.join(sizes, "code").withColumn("block", F.pmod(F.xxhash64("id", "code", F.lit(seed)), "n"))
    # Tasks take many buckets at a time.
    group = F.pmod(F.xxhash64("code", "block"), F.lit(1 + total * tables // 8_192))

    def compare(table: pa.Table) -> pa.Table:
        ids, groups, vectors = table["id"].to_numpy(), table["component_id"].to_numpy(), unit(matrix(table["vector"], dimensions))
        _, bucket = np.unique(np.stack([table["code"].to_numpy(), table["block"].to_numpy()]), axis=1, return_inverse=True)
        order = np.argsort(bucket, kind="stable")
        found = [_best(ids[rows], groups[rows], vectors[rows], k) for rows in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1)]
        return pa.table(dict(zip("ab", map(np.concatenate, list(zip(*found))[:2]))) | {"likeness": np.concatenate([f[2] for f in found])})

    return members.withColumn("group", group).groupBy("group").applyInArrow(compare, _EDGE)


def _lists(edges: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest neighbours of each vector: (a, near), nearest first."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"), "likeness"))
    near = F.sort_array(F.collect_set(F.struct("likeness", "b")), asc=False)
    return both.groupBy("a").agg(F.slice(near, 1, k).alias("near"))


def _descend(lists: DataFrame, rows: DataFrame, dimensions: int) -> DataFrame:
    """Edges between neighbours of one vector, of different groups, that are nearer than the worst in either's list."""
    worst = lists.select(F.col("a").alias("id"), F.element_at("near.likeness", -1).alias("worst"))
    known = rows.select("id", "component_id", "vector").join(worst, "id")
    members = lists.select("a", F.explode(F.concat(F.array("a"), "near.b")).alias("id")).join(known, "id")
    around = members.groupBy("a").agg(F.collect_list(F.struct("id", "component_id", "worst", "vector")).alias("m"))
    around = around.select(
        F.col("m.id").alias("ids"), F.col("m.component_id").alias("groups"), F.col("m.worst").alias("worst"), F.flatten("m.vector").alias("vectors")
    )

    def compare(batch: dict) -> dict:
        found = [(np.zeros(0, np.int64),) * 2 + (np.zeros(0),)]
        for ids, groups, worst, vectors in zip(*(batch[n] for n in ("ids", "groups", "worst", "vectors"))):
            ids, groups, worst = ids.values.to_numpy(), groups.values.to_numpy(), worst.values.to_numpy()
            vectors = unit(vectors.values.to_numpy().astype(float).reshape(-1, dimensions))
            likeness = np.triu(vectors @ vectors.T, 1)
            i, j = np.nonzero((likeness > np.minimum(worst[:, None], worst) + 1e-9) & (groups[:, None] != groups))
            found.append((ids[i], ids[j], likeness[i, j]))
        a, b, likeness = map(np.concatenate, zip(*found))
        return {"a": np.minimum(a, b), "b": np.maximum(a, b), "likeness": likeness}

    return map_batches(around, compare, _EDGE).distinct()


def _count_links(members: DataFrame, dimensions: int, least: float, block: int) -> DataFrame:
    """Links of each member of a group (id, component_id, vector, copies), counted block by block."""
    ship_package(members.sparkSession)
    sizes = members.groupBy("component_id").agg(F.ceil(F.count("*") / block).alias("n"))
    held = members.join(sizes, "component_id").withColumn("own", F.pmod(F.xxhash64("id"), "n"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1))
    left = held.withColumn("x", F.col("own")).withColumn("y", other).drop("n", "own")
    right = held.withColumn("y", F.col("own")).withColumn("x", other).drop("n", "own")
    right = right.toDF(*right.columns)  # columns of its own, as both sides are one table

    def count(a: pa.Table, b: pa.Table) -> pa.Table:
        ids, links = a["id"].to_numpy(), np.zeros(len(a), np.int64)
        if len(a) and len(b):
            near = unit(matrix(a["vector"], dimensions)) @ unit(matrix(b["vector"], dimensions)).T >= least
            links = near & (ids[:, None] != b["id"].to_numpy())
            links = links @ b["copies"].to_numpy()
        return pa.table({"id": ids, "links": links})

    keys = ["component_id", "x", "y"]
    counted = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(count, "id long, links long")
    return counted.groupBy("id").agg(F.sum("links").alias("links"))


def _audit(rows: DataFrame, total: int, dimensions: int, least: float, k: int, asked: int) -> float:
    """Mean share of a vector's links that are within its group, by comparing some vectors with all.

    Vectors with more than ``k`` links are judged apart from the others, as a large
    group would hide what small ones miss; the lower share counts.
    """
    chance = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(1 << 20)) < (1 << 20) * min(1.0, asked / max(1, total))
    sample = rows.where(chance).select("id", "component_id", "vector").limit(2 * asked).toPandas()
    if not len(sample):
        return 1.0
    ids, groups = sample["id"].to_numpy(), sample["component_id"].to_numpy()
    wanted = unit(np.stack(sample["vector"]).astype(float))

    def count(batch: dict) -> dict:
        # A cosine at the limit may be rounded to either side.
        near = wanted @ unit(matrix(batch["vector"], dimensions)).T >= least + 1e-9
        near &= ids[:, None] != batch["id"].to_numpy()
        copies = batch["copies"].to_numpy()
        return {"id": ids, "links": near @ copies, "found": (near & (groups[:, None] == batch["component_id"].to_numpy())) @ copies}

    columns = rows.select("id", "component_id", "vector", "copies")
    each = map_batches(columns, count, "id long, links long, found long").groupBy("id").agg(F.sum("links").alias("links"), F.sum("found").alias("found"))
    shares = each.where("links > 0").groupBy(F.col("links") > k).agg(F.avg(F.col("found") / F.col("links")).alias("share"))
    return min((r["share"] for r in shares.collect()), default=1.0)


def near_duplicate_vectors(
    vectors: DataFrame, least: float = 0.95, k: int = 8, recall: float = 0.999, block: int = 1_024, seed: int = 11
) -> DataFrame:
    """Link vectors with a cosine of ``least`` or more: rows (vec_id, n_links, component_id).

    ``n_links`` counts the other vectors linked directly, ``component_id`` is the
    smallest id reachable. Equal vectors are compared once and counted as many
    times as they occur. The search ends when a vector has on average a share of
    ``recall`` of its links. Vectors that ``usable_vectors`` leaves out have no links and
    are their own group; a ``vec_id`` should not repeat.
    """
    usable, dimensions = usable_vectors(vectors)
    distinct = usable.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    rows = stored(distinct.select("id", "vector", "copies"), "vectors")
    total = rows.count()
    groups = rows.select("id", F.col("id").alias("component_id"))
    held = rows.withColumn("component_id", F.col("id"))
    while total:
        edges = stored(_first_lists(held, total, dimensions, k, least, recall, block, seed), "edges")
        for _ in range(3):
            better = stored(_descend(stored(_lists(edges, k), "lists"), held, dimensions), "edges")
            edges = edges.unionByName(better)
            if better.count() < 0.02 * k * total:
                break
        links = edges.where(F.col("likeness") >= least).select("a", "b")
        groups = stored(components(links.unionByName(groups.toDF("a", "b"))), "groups")
        held = rows.join(groups, "id", "left").withColumn("component_id", F.coalesce("component_id", "id"))
        held = stored(held, "vectors")
        full = _lists(edges, k).where((F.size("near") == k) & (F.element_at("near.likeness", -1) >= least))
        if not full.head() and _audit(held, total, dimensions, least, k, 2_000) >= recall:
            break
        seed += 1
    counted = _count_links(rows.join(groups, "id"), dimensions, least, block)
    of_class = rows.join(groups, "id", "left").join(counted, "id", "left")
    of_class = of_class.select("vector", "copies", F.coalesce("component_id", "id").alias("component_id"), F.coalesce("links", F.lit(0)).alias("links"))
    linked = usable.join(of_class, "vector").select(
        F.col("id").alias("vec_id"), (F.col("links") + F.col("copies") - 1).alias("n_links"), "component_id"
    )
    everything = vectors.select(F.col("vec_id").cast("long").alias("vec_id")).join(linked, "vec_id", "left")
    return everything.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
