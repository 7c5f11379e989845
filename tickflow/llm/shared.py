"""Helpers shared by the corpus operators: stored tables, worker batches, connected components."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.session import run_folder, ship_package

#: A word is a run of characters that are not ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and read it back.

    Cuts the lineage: later steps, and retries after a lost executor, read the
    files instead of computing the rows again.
    """
    path = run_folder(df.sparkSession, f"llm/{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Size of what a worker handles at once.
_BATCH_BYTES = 8 << 20


def map_batches(df: DataFrame, function: Callable[[dict], dict], schema: str) -> DataFrame:
    """Apply ``function`` to the columns of each Arrow batch of ``df``, of some MB or a single row.

    It gets a dict of Arrow arrays and returns a dict of columns (Arrow, NumPy
    or lists) in the order of ``schema``.
    """
    ship_package(df.sparkSession)
    empty = df.sparkSession.createDataFrame([], schema)
    target = pa.schema([_arrow_field(f) for f in empty.schema])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in _parts(whole)):
            out = function({n: batch.column(i) for i, n in enumerate(batch.schema.names)})
            arrays = [c if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(out.values(), target)]
            yield pa.RecordBatch.from_arrays([a.cast(f.type) for a, f in zip(arrays, target)], schema=target)

    return df.mapInArrow(run, empty.schema)


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    rows = max(1, int(batch.num_rows * _BATCH_BYTES / max(1, batch.nbytes)))
    for start in range(0, max(1, batch.num_rows), rows):
        yield batch.slice(start, rows)


def _arrow_field(field) -> pa.Field:
    from pyspark.sql.pandas.types import to_arrow_type

    return pa.field(field.name, to_arrow_type(field.dataType))


def slices(texts: list[str | None], limit: int = 1_000_000) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of about ``limit`` characters, a longer text alone."""
    start = size = 0
    for i, text in enumerate(texts):
        length = len(text or "")
        if i > start and size + length > limit:
            yield start, i
            start, size = i, 0
        size += length
    if start < len(texts):
        yield start, len(texts)


def components(links: DataFrame) -> DataFrame:
    """Connected components of undirected ``links`` (a, b): rows (id, component_id).

    ``component_id`` is the smallest id reachable. Ids without a link to another
    id are not in the result. Each round hangs every id's larger neighbours, then
    its smaller ones, below its smallest neighbour; rounds end when each
    component is a star. Every round is stored, so no id's links are gathered in
    one task and the lineage stays short.
    """
    edges = stored(_ordered(links), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = _ordered(large)
        lowest = large.groupBy("b").agg(F.min("a").alias("m"))
        small = large.join(lowest, "b").select(F.col("a"), F.col("m").alias("b"))
        own = lowest.select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(_ordered(small.unionByName(own)), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    members = edges.select(F.col("b").alias("id"), F.col("a").alias("component_id"))
    return members.unionByName(edges.select(F.col("a").alias("id"), F.col("a").alias("component_id")).distinct())


def _ordered(links: DataFrame) -> DataFrame:
    """Distinct links with a < b."""
    pair = links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    return pair.distinct()
