"""Remove passages that an earlier document has, by bucket-pointer refinement.

As in the building of a suffix array, places in the texts are first put in buckets
by the q-gram that stands there, and buckets are then refined by the buckets of
later offsets: a bucket of 2q bytes is a pair of buckets of q bytes. Two changes
make this a distributed job. Bucket identifiers are hashes, so that each document
refines its own without asking for others'. And of all places only anchors are
sent: the smallest q-gram of each passage of ``length`` bytes, which equal
passages share. Most anchors are alone in their bucket and settled at once. Where
an anchor's whole surroundings stand in an earlier document, they go. Only what is
left is refined to single passages.

Repeats within a batch are found there, so that a passage which many documents
have is sent once a batch.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm.letters import mixed
from tickflow.llm.shared import map_batches, stored

_GRAM = 24
#: Text that a group of buckets covers; it sets how many groups there are.
_GROUP_BYTES = 8 << 20
_BUCKETS = "part long, asked binary, known binary"
_SETTLED = "doc_id long, place long, refine boolean"


def _pair(bucket: np.ndarray, offset: int) -> np.ndarray:
    """Buckets refined by the bucket ``offset`` bytes later."""
    later = bucket[offset:]
    return bucket[: len(later)] * np.uint64(0x9E3779B97F4A7C15) + (later ^ (later >> np.uint64(29))) * np.uint64(0xC2B2AE3D27D4EB4F)


class Anchors:
    """The anchors of a text and the passages that each stands for.

    Passages that begin from ``first`` to ``last`` share the anchor ``gram``;
    ``whole`` identifies the text from the first one's beginning to the last one's
    end, and ``passages`` every passage by its beginning.
    """

    def __init__(self, data: bytes, length: int):
        bucket = np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1)
        for offset in (1, 2, 4, 8, 8):
            bucket = _pair(bucket, offset)
        least, width, span = mixed(bucket), 1, length - _GRAM + 1
        while width < span:
            offset = min(width, span - width)
            least, width = np.minimum(least[:-offset], least[offset:]), width + offset
        done = _GRAM
        while done < length:
            offset = min(done, length - done)
            bucket, done = _pair(bucket, offset), done + offset
        self.passages = mixed(bucket)
        changes = np.flatnonzero(least[1:] != least[:-1])
        self.first, self.last = np.append(0, changes + 1), np.append(changes, len(least) - 1)
        self.gram = least[self.first]
        # An odd factor for each place, so that no passage of a run can differ unnoticed.
        place = np.arange(len(least)) - np.repeat(self.first, self.last - self.first + 1)
        total = np.add.reduceat(self.passages * (2 * place + 1).astype(np.uint64), self.first)
        self.whole = mixed(total * np.uint64(3) + (self.last - self.first).astype(np.uint64))

    def places(self) -> np.ndarray:
        return _place(self.gram, self.whole)


def _place(bucket: np.ndarray, detail: np.ndarray) -> np.ndarray:
    """What a document calls a bucket and its detail: 48 and 16 bits of them."""
    return (bucket & np.uint64(~0xFFFF & (2**64 - 1))) | (detail & np.uint64(0xFFFF))


def _packed(bucket: np.ndarray, detail: np.ndarray, doc: np.ndarray) -> bytes:
    """Arrays byte by byte: 6 bytes of each bucket, 4 of its detail, 8 of the document, which compress well."""
    planes = [bucket.view(np.uint8).reshape(-1, 8)[:, 2:], detail.view(np.uint8).reshape(-1, 8)[:, :4], doc.view(np.uint8).reshape(-1, 8)]
    return np.concatenate(planes, 1).T.tobytes()


def _unpacked(blobs: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rows = np.concatenate([np.zeros((0, 18), np.uint8), *[np.frombuffer(b, np.uint8).reshape(18, -1).T for b in blobs if b]])
    wide = np.zeros((len(rows), 24), np.uint8)
    wide[:, 2:8], wide[:, 8:12], wide[:, 16:] = rows[:, :6], rows[:, 6:10], rows[:, 10:]
    bucket, detail, doc = np.ascontiguousarray(wide.reshape(-1, 3, 8).transpose(1, 0, 2)).view(np.uint64)[..., 0]
    return bucket, detail, doc.view(np.int64)


def _asked(bucket: np.ndarray, detail: np.ndarray, doc: np.ndarray, parts: int) -> dict:
    """Rows that ask whether an earlier document is in the same bucket and detail.

    Of the documents of this batch the first asks; the others are known to follow it.
    """
    order = np.lexsort((doc, detail & np.uint64(0xFFFFFFFF), bucket))
    bucket, detail, doc = bucket[order], detail[order], doc[order]
    new = np.ones(len(bucket), bool)
    new[1:] = (bucket[1:] >> np.uint64(16) != bucket[:-1] >> np.uint64(16)) | ((detail[1:] ^ detail[:-1]) & np.uint64(0xFFFFFFFF) != 0)
    leader = doc[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))] if len(doc) else doc
    columns: dict[str, dict[int, bytes]] = {}
    for name, chosen, by in (("asked", new, bucket >> np.uint64(16)), ("known", ~new & (doc > leader), mixed(doc.view(np.uint64)))):
        part = (by[chosen] % np.uint64(parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        values = [x[chosen][order] for x in (bucket, detail, doc)]
        found, begins = np.unique(part[order], return_index=True)
        ends = np.append(begins[1:], len(part))
        columns[name] = {int(p): _packed(*[np.ascontiguousarray(v[a:b]) for v in values]) for p, a, b in zip(found, begins, ends)}
    part = sorted(columns["asked"].keys() | columns["known"].keys())
    return {"part": part} | {n: [c.get(p) for p in part] for n, c in columns.items()}


def _settle(table: pa.Table) -> pa.Table:
    """Which places of which documents stand in an earlier one, and which to refine.

    A bucket with several details is refined: the first document of each detail goes on.
    """
    bucket, detail, doc = _unpacked(table["asked"].to_pylist())
    order = np.lexsort((doc, detail, bucket))
    bucket, detail, doc = bucket[order], detail[order], doc[order]
    other = np.append(True, bucket[1:] != bucket[:-1])[: len(bucket)]
    new = other | np.append(True, detail[1:] != detail[:-1])[: len(bucket)]
    number = np.cumsum(other) - 1
    leader = doc[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))] if len(doc) else doc
    begins = np.flatnonzero(other)
    several = np.bincount(number, new) > 1 if len(doc) else other
    if len(doc):
        several &= np.minimum.reduceat(doc, begins) < np.maximum.reduceat(doc, begins)
    refine, repeated = new & several[number], doc > leader
    known = _unpacked(table["known"].to_pylist())
    place = np.concatenate([_place(bucket, detail)[refine], _place(bucket, detail)[repeated], _place(*known[:2])])
    docs = np.concatenate([doc[refine], doc[repeated], known[2]])
    return pa.table({"doc_id": docs, "place": place.view(np.int64), "refine": np.arange(len(docs)) < refine.sum()})


def _among(values: np.ndarray, chosen) -> np.ndarray:
    """Which of ``values`` are in the Arrow list ``chosen``, which may be null."""
    if not chosen.is_valid:
        return np.zeros(len(values), bool)
    return np.isin(values, chosen.values.to_numpy(zero_copy_only=False).view(np.uint64))


def remove_repeats(docs: DataFrame, length: int = 50, as_text: bool = False) -> DataFrame:
    """Remove every byte that a passage of ``length`` bytes covers which an earlier document has too.

    Texts are UTF-8 bytes, a null text has none, and ``doc_id`` sets the order.
    Passages are judged on the input and never cross documents. Returns the columns
    of ``docs`` but ``text``, with ``kept`` (the bytes left; with ``as_text`` a string
    without the characters that were cut in two), ``n_bytes``, ``n_removed`` and
    ``n_spans`` (runs removed); columns of these names are replaced. Rows with one ``doc_id`` count as one document and
    don't take from each other; rows without one are left out. ``length`` is at least 24.
    """
    added = ["kept", "n_bytes", "n_removed", "n_spans"]
    docs = docs.drop(*added).where("doc_id is not null").withColumn("doc_id", F.col("doc_id").cast("long"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 16 + size // _GROUP_BYTES

    def ask(batch: dict, chosen=None) -> dict:
        buckets, details, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for i, doc_id in enumerate(batch["doc_id"].to_numpy()):
            data = (batch["text"][i].as_py() or "").encode()
            if len(data) < length:
                continue
            anchors = Anchors(data, length)
            if "refine" in batch:
                runs = np.flatnonzero(_among(anchors.places(), batch["refine"][i]))
                sent = np.concatenate([np.zeros(0, np.uint64), *[anchors.passages[anchors.first[r] : anchors.last[r] + 1] for r in runs]])
                sent = np.unique(sent)
                buckets.append(sent), details.append(sent)
            else:
                buckets.append(anchors.gram), details.append(anchors.whole)
            owners.append(np.full(len(buckets[-1]), doc_id))
        return _asked(np.concatenate(buckets), np.concatenate(details), np.concatenate(owners), parts)

    def settle(asked: DataFrame) -> DataFrame:
        return asked.groupBy("part").applyInArrow(_settle, _SETTLED)

    def gathered(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("doc_id").agg(F.collect_set("place").alias(name)).hint("shuffle_hash")

    def clean(batch: dict) -> dict:
        out = {n: [] for n in added}
        for text, whole, single in zip(batch["text"], batch["whole"], batch["single"]):
            data = (text.as_py() or "").encode()
            edges = np.zeros(len(data) + 1, np.int64)
            if len(data) >= length and (whole.is_valid or single.is_valid):
                anchors = Anchors(data, length)
                runs = _among(anchors.places(), whole)
                np.add.at(edges, anchors.first[runs], 1)
                np.add.at(edges, anchors.last[runs] + length, -1)
                starts = np.flatnonzero(_among(_place(anchors.passages, anchors.passages), single))
                edges[starts] += 1
                edges[starts + length] -= 1
            gone = np.cumsum(edges)[:-1] > 0
            kept = np.frombuffer(data, np.uint8)[~gone].tobytes() if gone.any() else data
            out["kept"].append(kept.decode(errors="ignore") if as_text else kept)
            out["n_bytes"].append(len(data))
            out["n_removed"].append(int(gone.sum()))
            out["n_spans"].append(int((gone & ~np.append(False, gone[:-1])).sum()))
        return {"rest": batch["rest"]} | out

    settled = stored(settle(map_batches(docs.select("doc_id", "text"), ask, _BUCKETS)), "anchors")
    # Both joins below read one exchange of the texts, hence the same columns.
    texts = docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c != "text"]).alias("rest"))
    refined = texts.join(gathered(settled.where("refine"), "refine"), "doc_id")
    single = settle(map_batches(refined, ask, _BUCKETS)).where("not refine")
    found = texts.join(gathered(settled.where("not refine"), "whole"), "doc_id", "left")
    found = found.join(gathered(single, "single"), "doc_id", "left")
    rest = texts.schema["rest"].dataType.simpleString()
    cleaned = map_batches(found, clean, f"rest {rest}, kept {'string' if as_text else 'binary'}, n_bytes long, n_removed long, n_spans long")
    return cleaned.select("rest.*", *added)
