"""Near-duplicate documents by a chosen-path similarity join over minwise hashes.

A document is its set of word shingles. Equal sets are one class from the start.
The classes then go down several independent trees: a node sends each on by one
minwise hash of its set, chosen at random for that node, so similar sets tend to
stay together. Nodes with few members are compared exhaustively on sketches,
larger ones branch on. Candidate links are confirmed on the full sets; where one is
refused, all that it would have joined are compared on their full sets.

A node whose members stay together on the way down, as texts of one template do,
doesn't branch; its members are compared too, block by block. How many trees a set
goes down depends on how deep its leaves lie, so that a pair at the limit meets in
one of them with the chance asked for.
"""

from __future__ import annotations

from functools import reduce
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm.letters import mixed
from tickflow.llm.shared import components, map_batches, slices, stored

_HASHES = 128
_BINS = 256
_DEPTHS = (3, 5, 8)
_BLOCK = 2_048
_FACTORS = mixed(np.arange(1, _HASHES + 1, dtype=np.uint64)) | np.uint64(1)
#: Four signs for each value of a sketch, so that a product of matrices counts equal ones.
_SIGNS = np.random.default_rng(1).choice(np.array([-0.5, 0.5], np.float32), (256, 4))
_SIGNS[0] = 0
_UPPER = np.arange(256, dtype=np.uint8)
_UPPER[65:91] += 32


def shingle_sets(texts: list[str | None], words: int) -> list[np.ndarray]:
    """The distinct shingles of each text as sorted 64-bit hashes.

    A text with fewer than ``words`` words has its whole sequence as one shingle.
    """
    encoded = [(text or "").encode() for text in texts]
    data = _UPPER[np.frombuffer(b"\n".join([b"", *encoded, b""]), np.uint8)]
    white = (data == 32) | ((data >= 9) & (data <= 13))
    starts = np.flatnonzero(white[:-1] & ~white[1:]) + 1
    if not len(starts):
        return [np.zeros(0, np.uint64)] * len(texts)
    # A word's hash adds up its bytes with their places.
    place = np.arange(len(data)) - np.repeat(np.append(0, starts), np.diff(np.append(np.append(0, starts), len(data))))
    letters = mixed(data.astype(np.uint64) | (place.astype(np.uint64) << np.uint64(8)))
    letters[white] = 0
    word = mixed(np.add.reduceat(letters, starts))
    edges = np.searchsorted(starts, np.cumsum([1, *[len(e) + 1 for e in encoded]]))
    long = max(0, len(word) - words + 1)
    shingle = np.zeros(long, np.uint64)
    for i in range(words):
        shingle = mixed(shingle + word[i : i + long] + np.uint64(i))
    sets = []
    for a, b in zip(edges, edges[1:]):
        if b - a >= words:
            sets.append(np.unique(shingle[a : b - words + 1]))
        elif b > a:
            whole = reduce(lambda h, w: mixed(h + w), word[a:b, None], np.full(1, b - a, np.uint64))
            sets.append(whole)
        else:
            sets.append(word[:0])
    return sets


def _sketches(docs: DataFrame, words: int) -> DataFrame:
    """Size, equality key, minwise hashes and sketch of each document's set.

    The sketch has the smallest member of each of 256 ranges of hashes, a byte each.
    """
    edges = np.arange(_BINS + 1, dtype=np.uint64) << np.uint64(56)
    edges[-1] = np.uint64(2**64 - 1)

    def sketch(batch: dict) -> dict:
        texts, sizes, keys, hashes, bins = batch["text"].to_pylist(), [], [], [], []
        for start, end in slices(texts):
            for members in shingle_sets(texts[start:end], words):
                sizes.append(len(members))
                if not len(members):
                    keys.append(None), hashes.append(None), bins.append(None)
                    continue
                keys.append(np.array([mixed(members).sum(), mixed(~members).sum()]).tobytes())
                least = (members[:, None] * _FACTORS).min(0)
                hashes.append((least >> np.uint64(40)).astype("<u2").tobytes())
                first = np.searchsorted(members, edges)
                value = (mixed(members[np.minimum(first[:-1], len(members) - 1)]) % np.uint64(255) + np.uint64(1)).astype(np.uint8)
                bins.append(np.where(first[1:] > first[:-1], value, 0).astype(np.uint8).tobytes())
        return {"doc_id": batch["doc_id"], "n_shingles": sizes, "set_key": keys, "hashes": hashes, "sketch": bins}

    columns = [F.col("doc_id").cast("long").alias("doc_id"), "text"]
    schema = "doc_id long, n_shingles long, set_key binary, hashes binary, sketch binary"
    return map_batches(docs.select(*columns), sketch, schema)


def _trees(depth: int, least: float, recall: float) -> int:
    """Trees in which two sets of similarity ``least`` share a node of ``depth`` at least once with a chance of ``recall``."""
    equal = np.arange(_HASHES + 1)
    chance = np.array([comb(_HASHES, int(m)) * least**m * (1 - least) ** (_HASHES - m) for m in equal])
    apart = 1 - (equal / _HASHES) ** depth
    trees = 1
    while chance @ apart**trees > 1 - recall:
        trees += 1
    return trees


def _paths(classes: DataFrame, trees: range) -> DataFrame:
    """The nodes each class passes in every tree: one row per tree, a column per depth."""

    def walk(batch: dict) -> dict:
        ids = batch["id"].to_numpy()
        least = np.frombuffer(b"".join(batch["hashes"].to_pylist()), "<u2").reshape(-1, _HASHES)
        node = np.repeat(mixed(np.array(trees, np.uint64) + np.uint64(1))[None], len(ids), 0)
        nodes = {}
        for depth in range(1, max(_DEPTHS) + 1):
            chosen = (node % np.uint64(_HASHES)).astype(np.int64)
            node = mixed(node + mixed(np.take_along_axis(least, chosen, 1).astype(np.uint64)) + np.uint64(depth))
            if depth in _DEPTHS:
                nodes[f"node{depth}"] = node.ravel().view(np.int64)
        return {"id": np.repeat(ids, len(trees))} | nodes

    return map_batches(classes.select("id", "hashes"), walk, "id long, " + ", ".join(f"node{d} long" for d in _DEPTHS))


def _leaves(paths: DataFrame, few: int, least: float) -> DataFrame:
    """Where each path ends: rows (node, id, depth, n), ``n`` being the node's members.

    That is at a node with ``few`` members or less, or one whose members stay
    together further down half as often as similar ones do, so that branching would
    part more links than it saves comparisons. Nodes with one member are left out.
    """
    leaves = []
    for depth, deeper in zip(_DEPTHS, (*_DEPTHS[1:], None)):
        node = f"node{depth}"
        below = paths.groupBy(node, f"node{deeper}" if deeper else F.lit(0).alias("all")).agg(F.count("*").alias("n"))
        sizes = below.groupBy(node).agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("together")).where("n > 1")
        stay = least ** (deeper - depth) / 2 if deeper else 0.0
        ends = (F.col("n") <= few) | (F.col("together") >= stay * F.col("n") * F.col("n"))
        sized = paths.join(sizes.withColumn("ends", ends), node)
        leaves.append(sized.where("ends").select(F.col(node).alias("node"), "id", F.lit(depth).alias("depth"), "n"))
        paths = sized.where("not ends").select(paths.columns)
    return reduce(DataFrame.unionByName, leaves)


def _all_leaves(classes: DataFrame, few: int, least: float, recall: float) -> DataFrame:
    """The leaves of as many trees as each class needs: those with deeper leaves go down more."""
    done, parts, left = 0, [], classes.select("id", "hashes")
    for depth in _DEPTHS:
        trees = _trees(depth, least, recall)
        parts.append(stored(_leaves(stored(_paths(left, range(done, trees)), "paths"), few, least), "leaves"))
        deeper = reduce(DataFrame.unionByName, parts).where(F.col("depth") > depth).select("id").distinct()
        if not deeper.head():
            break
        done, left = trees, stored(left.join(deeper, "id", "left_semi"), "deeper")
    return reduce(DataFrame.unionByName, parts)


def _cells(leaves: DataFrame) -> DataFrame:
    """Rows (cell, id) such that any two members of a leaf share a cell of about two blocks at most."""
    blocks = F.when(F.col("n") <= 2 * _BLOCK, 1).otherwise(F.ceil(F.col("n") / _BLOCK)).cast("long")
    cut = leaves.select("node", "id", blocks.alias("blocks")).withColumn("own", F.pmod(F.xxhash64("id", "node"), "blocks"))
    cut = cut.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    cut = cut.where("blocks = 1 or own <> other")
    return cut.select(F.xxhash64("node", F.least("own", "other"), F.greatest("own", "other")).alias("cell"), "id")


def _likeness(sketches: np.ndarray) -> np.ndarray:
    """Estimated similarity of all pairs."""
    signs = _SIGNS[sketches].reshape(len(sketches), -1)
    full = (sketches > 0).astype(np.float32)
    either = full @ -full.T
    either += full.sum(1)
    either += full.sum(1)[:, None]
    return signs @ signs.T / either


def _forest(likeness: np.ndarray, least: float, group: np.ndarray) -> tuple[list[tuple[int, int, float]], np.ndarray]:
    """Links of the most similar members that join all groups with a likeness of ``least`` or more, and the groups then.

    In each round every group takes its best link to another one.
    """
    links, group = [], group.copy()
    best, value = np.zeros(len(group), int), np.zeros(len(group))
    while True:
        for at in range(0, len(group), 512):
            rows = np.where(group[at : at + 512, None] == group, -1, likeness[at : at + 512])
            best[at : at + 512], value[at : at + 512] = rows.argmax(1), rows.max(1)
        order = np.argsort(-value, kind="stable")
        order = order[value[order] >= least]
        if not len(order):
            return links, group
        for i in order[np.sort(np.unique(group[order], return_index=True)[1])]:
            if group[i] != group[best[i]]:
                links.append((i, best[i], value[i]))
                group[group == group[i]] = group[best[i]]


def _candidates(cells: DataFrame, classes: DataFrame, least: float) -> DataFrame:
    """Candidate links (cell, part, a, b, likeness) from exhaustive comparison within each cell.

    They join all that may be similar; members of a cell so joined are a ``part``.
    """
    members = cells.join(classes.select("id", "sketch"), "id")
    nodes = members.groupBy("cell").agg(F.sort_array(F.collect_list(F.struct("id", "sketch"))).alias("members"))
    nodes = nodes.where(F.size("members") > 1)
    nodes = nodes.select("cell", F.col("members.id").alias("ids"), F.array_join(F.transform("members.sketch", F.hex), "").alias("sketches"))

    def compare(batch: dict) -> dict:
        found = []
        for cell, ids, sketches in zip(*(batch[n].to_pylist() for n in ("cell", "ids", "sketches"))):
            rows = np.frombuffer(bytes.fromhex(sketches), np.uint8).reshape(-1, _BINS)
            links, part = _forest(_likeness(rows), least, np.arange(len(ids)))
            found += [(cell, ids[part[i]], min(ids[i], ids[j]), max(ids[i], ids[j]), value) for i, j, value in links]
        return dict(zip(("cell", "part", "a", "b", "likeness"), zip(*found) if found else [[]] * 5))

    return map_batches(nodes, compare, "cell long, part long, a long, b long, likeness double")


def _confirmed(links: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The links (a, b) whose full sets are similar enough."""
    both = links.select("a", "b").join(sets.select(F.col("id").alias("a"), F.col("members").alias("x")), "a")
    both = both.join(sets.select(F.col("id").alias("b"), F.col("members").alias("y")), "b")

    def compare(batch: dict) -> dict:
        keep = []
        for x, y in zip(batch["x"], batch["y"]):
            x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
            shared = len(np.intersect1d(x, y, assume_unique=True))
            keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
        keep = pa.array(keep, pa.bool_())
        return {"a": batch["a"].filter(keep), "b": batch["b"].filter(keep)}

    return map_batches(both.select("a", "b", "x", "y"), compare, "a long, b long")


def _similar(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Whether each two of the sets are similar enough."""
    sizes = np.array([len(members) for members in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    order = np.argsort(column, kind="stable")
    order = order[times[column[order]] > 1]
    row, column = np.repeat(np.arange(len(sets)), sizes)[order], (np.cumsum(times > 1) - 1)[column[order]]
    shared = np.zeros((len(sets),) * 2, np.float32)
    for start in range(0, (times > 1).sum(), 2_048):
        a, b = np.searchsorted(column, [start, start + 2_048])
        held = np.zeros((len(sets), 2_048), np.float32)
        held[row[a:b], column[a:b] - start] = 1
        shared += held @ held.T
    return np.stack([100 * both.astype(float) >= percent * (size + sizes - both) for size, both in zip(sizes, shared)])


def _displaced(links: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between ``groups`` that a refused candidate kept from being one.

    A part with a refused candidate is compared again, on the full sets.
    """
    known = links.join(groups.toDF("a", "ga"), "a", "left").join(groups.toDF("b", "gb"), "b", "left")
    refused = F.max(F.coalesce("ga", "a") != F.coalesce("gb", "b")).alias("refused")
    ids = F.array_sort(F.array_union(F.collect_set("a"), F.collect_set("b"))).alias("ids")
    parts = known.groupBy("cell", "part").agg(refused, ids).where(F.col("refused") & (F.size("ids") > 2)).select("ids").distinct()
    members = parts.select(F.xxhash64("ids").alias("part"), F.explode("ids").alias("id")).join(groups, "id", "left")
    members = members.join(sets, "id").select("part", F.struct("id", F.coalesce("component_id", "id").alias("group"), "members").alias("m"))
    whole = members.groupBy("part").agg(F.collect_list("m").alias("m")).select("m.id", "m.group", "m.members")

    def compare(batch: dict) -> dict:
        a, b = [], []
        for ids, group, sets in zip(batch["id"], batch["group"], batch["members"]):
            ids, group = ids.values.to_numpy(), np.unique(group.values.to_numpy(), return_inverse=True)[1]
            near = _similar([np.frombuffer(x.as_buffer(), np.uint64) for x in sets.values], percent)
            for i, j, _ in _forest(near, 1, group)[0]:
                a.append(ids[i]), b.append(ids[j])
        return {"a": a, "b": b}

    return map_batches(whole, compare, "a long, b long")


def near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 80, recall: float = 0.999, few: int = 256
) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles are similar.

    Two documents are linked if their intersection is at least ``percent`` percent
    of their union; of the links just at that limit, a share of ``recall`` is looked
    at, of closer ones more. Returns rows (doc_id, n_shingles, component_id), where
    ``component_id`` is the smallest id reachable by links. Letters A-Z count as
    lower case. Null and blank texts have no shingles and no links. Repeated rows
    are in one group; rows without ``doc_id`` are left out. Other columns of
    ``docs`` are ignored.
    """
    docs = docs.where("doc_id is not null")
    sketches = stored(_sketches(docs, words), "sketches")
    full = sketches.where("n_shingles > 0")
    first = F.min_by(F.struct("hashes", "sketch"), "doc_id").alias("of")
    classes = stored(full.groupBy("set_key").agg(F.min("doc_id").alias("id"), first).select("set_key", "id", "of.*"), "classes")
    cells = _cells(_all_leaves(classes, few, percent / 100, recall))
    # Four standard errors of the sketches' estimate below the limit.
    links = stored(_candidates(cells, classes, percent / 100 - 0.1), "candidates")

    ends = links.select(F.col("a").alias("id")).union(links.select("b")).distinct()

    def sets_of(batch: dict) -> dict:
        texts, sets = batch["text"].to_pylist(), []
        for start, end in slices(texts):
            sets += [members.tobytes() for members in shingle_sets(texts[start:end], words)]
        return {"id": batch["id"], "members": sets}

    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(ends.hint("shuffle_hash"), "id")
    sets = stored(map_batches(texts, sets_of, "id long, members binary"), "sets").dropDuplicates(["id"])
    # Each class's best link first; then only those that would join two groups.
    both = links.select("a", "b", "likeness").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"), "likeness"))
    best = both.groupBy("a").agg(F.max_by("b", F.struct("likeness", "b")).alias("b"))
    best = best.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    sure = stored(_confirmed(best, sets, percent), "confirmed")
    groups = components(sure)
    left = links.select("a", "b").distinct().join(best, ["a", "b"], "left_anti")
    left = left.join(groups.toDF("a", "ga"), "a", "left").join(groups.toDF("b", "gb"), "b", "left")
    left = left.where("ga is null or gb is null or ga <> gb")
    sure = stored(sure.unionByName(_confirmed(left, sets, percent)), "confirmed")
    groups = stored(components(sure), "groups")
    displaced = stored(_displaced(links, groups, sets, percent), "displaced")
    if displaced.head():
        groups = stored(components(sure.unionByName(displaced)), "groups")

    of_class = classes.select("set_key", "id").join(groups, "id", "left")
    of_class = of_class.select("set_key", F.coalesce("component_id", "id").alias("component_id"))
    found = sketches.select("doc_id", "n_shingles", "set_key").join(of_class, "set_key", "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
