"""Tables kept on a shared file system and brought up to date by key.

A table is a folder of Parquet files, mostly partitioned by the UTC day of a time in its
key. ``upsert`` compares the rows given with those stored and rewrites only partitions in
which a row is new or different, so giving the same rows again changes no file. Merged
partitions are written beside the table first and then replace the old ones; if a job
is stopped in between, the next one to use the table puts them in place.

One writer at a time may change a table.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tickflow.schemas import CANDLE_KEY, PREDICTION_KEY
from tickflow.session import materialize, run_folder, use_utc
from tickflow.sources.tables import read_if_present

#: Key of each kept table, and what it is partitioned by: a column of the key, or the day of one (epoch ms).
KEPT_TABLES: dict[str, tuple[list[str], dict[str, str]]] = {
    "trades": (["pair", "timestamp_ms"], {"day": "timestamp_ms"}),
    "candles": (CANDLE_KEY, {"day": "window_start_ms"}),
    "message_candles": (CANDLE_KEY, {"day": "window_start_ms"}),
    "indicators": (CANDLE_KEY, {"day": "window_start_ms"}),
    "social_metrics": (["coin", "time_ms"], {"day": "time_ms"}),
    "news": (["id"], {"day": "timestamp_ms"}),
    "news_sentiment": (["coin", "timestamp_ms"], {"day": "timestamp_ms"}),
    "predictions": (PREDICTION_KEY, {"pair": "pair"}),
}
#: Readers of predictions want the newest target times first.
NEWEST_FIRST = {"predictions": "predicted_ts_ms"}


def day_of(ms: Column) -> Column:
    """UTC day of an epoch-ms time as ``YYYY-MM-DD``."""
    return F.date_format(F.timestamp_millis(ms), "yyyy-MM-dd")


def _equal(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> Column:
    return reduce(Column.__and__, [left[c].eqNullSafe(right[c]) for c in columns])


class StoredTable:
    """A table at ``path`` with rows of ``schema``, unique by ``key``.

    ``parts`` maps each partition column to itself, if it is a column of the table, or
    else to the epoch-ms column whose UTC day it holds. All must follow from the key.
    ``newest_first`` names a column by which files are sorted, descending.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, key: Sequence[str], parts: dict[str, str],
                 newest_first: str | None = None):
        self.spark, self.path, self.key, self.parts = use_utc(spark), path.rstrip("/"), list(key), parts
        self.newest_first = newest_first
        fields = [StructField(f.name, f.dataType) for f in schema if f.name not in parts]
        self.schema = StructType(fields + [StructField(name, StringType()) for name in parts])
        self._finish_merge()

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """The rows stored, with their partition columns; ``only`` has the partitions to read."""
        rows = read_if_present(self.spark, self.path, self.schema)
        return rows if only is None else self._among(rows, only)

    def upsert(self, rows: DataFrame) -> DataFrame:
        """Store ``rows``, unique by key, and return those that were new or different."""
        placed = {name: F.col(name) if name == source else day_of(F.col(source)) for name, source in self.parts.items()}
        given = rows.withColumns(placed).select(self.schema.names)
        if not self._folders(self.path):
            self._write(given, self.path, "overwrite")
            return self.read()
        given = materialize(given)
        stored = self._among(self.read(), given)
        changed = materialize(given.join(stored, _equal(given, stored, self.schema.names), "left_anti"))
        old = self._among(self.read(), changed)
        if old.isEmpty():  # nothing to merge with, and nothing to lose
            self._replace(changed)
            return changed
        merged = old.join(changed, _equal(old, changed, self.key), "left_anti").unionByName(changed)
        merge = f"{self.path}-merges/{uuid.uuid4().hex}"
        self._write(merged, merge, "error")
        self._replace(self.spark.read.schema(self.schema).parquet(merge))
        self._files().delete(self._path(merge), True)  # made above, and now part of the table
        return changed

    def _among(self, rows: DataFrame, others: DataFrame) -> DataFrame:
        """The rows in partitions of ``others``, as a list of values, so that other folders aren't even opened."""
        wanted = [tuple(r) for r in others.select(*self.parts).distinct().collect()]
        for i, name in enumerate(self.parts):
            rows = rows.where(F.col(name).isin(sorted({w[i] for w in wanted if w[i] is not None})))
        return rows

    def _write(self, rows: DataFrame, path: str, mode: str, **options: str) -> None:
        # Rebalancing gives each partition a few files of a good size, however large it is.
        rows = rows.hint("rebalance", *self.parts)
        if self.newest_first:
            rows = rows.sortWithinPartitions(*self.parts, F.desc(self.newest_first))
        rows.write.mode(mode).options(**options).partitionBy(*self.parts).parquet(path)

    def _replace(self, rows: DataFrame) -> None:
        """Put ``rows`` in the place of the partitions that they are in."""
        self._write(rows, self.path, "overwrite", partitionOverwriteMode="dynamic")

    def _path(self, path: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(path)

    def _files(self):
        return self._path(self.path).getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _folders(self, path: str) -> list[str]:
        """Folders of finished writes that match ``path``."""
        return [str(found.getPath().getParent()) for found in self._files().globStatus(self._path(f"{path}/_SUCCESS")) or []]

    def _finish_merge(self) -> None:
        """Put merged partitions in place that a stopped job had ready, once."""
        ready = self._folders(f"{self.path}-merges/*")
        if ready:
            done = read_if_present(self.spark, f"{self.path}-finished", "value string", "text")
            for merge in sorted(set(ready) - {r["value"] for r in done.collect()}):
                self._replace(self.spark.read.schema(self.schema).parquet(merge))
                self.spark.createDataFrame([(merge,)], "value string").write.mode("append").text(f"{self.path}-finished")


def kept_table(spark: SparkSession, store: str, name: str, schema: StructType) -> StoredTable:
    """The kept table ``name`` in the folder ``store``."""
    key, parts = KEPT_TABLES[name]
    return StoredTable(spark, f"{store.rstrip('/')}/{name}", schema, key, parts, NEWEST_FIRST.get(name))


def keep(rows: DataFrame, name: str, store: str | None = None) -> DataFrame:
    """Upsert ``rows`` into the kept table ``name`` and return the whole table.

    Without ``store``, the folder of the tables, a new one under the checkpoint folder is taken.
    """
    spark = rows.sparkSession
    table = kept_table(spark, store or run_folder(spark, "tables"), name, rows.schema)
    table.upsert(rows)
    return table.read().select(rows.columns)
