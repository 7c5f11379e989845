"""Stored tables: merges by key, untouched files, stopped jobs, and the daily refresh. All rows are made up for the test."""

from __future__ import annotations

import os

import pytest

from frames import mismatches
from tickflow.operators import indicators as I
from tickflow.operators import trades as T
from tickflow.plans import market
from tickflow.schemas import struct
from tickflow.sources.stored import StoredTable

DAY = 86_400_000
SCHEMA = struct("pair string, at_ms bigint, price double")


def files(path) -> dict[str, float]:
    return {os.path.join(at, f): os.path.getmtime(os.path.join(at, f)) for at, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def table(spark, path) -> StoredTable:
    return StoredTable(spark, str(path), SCHEMA, ["pair", "at_ms"], {"day": "at_ms"})


def rows(stored: StoredTable) -> set:
    return {(r.pair, r.at_ms, r.price) for r in stored.read().collect()}


def test_upsert_rewrites_only_days_that_change(spark, tmp_path):
    stored = table(spark, tmp_path / "t")
    give = lambda *new: stored.upsert(spark.createDataFrame(new, SCHEMA)).count()
    assert give(("a", 1, 1.0), ("b", 2, None), ("a", DAY, 3.0)) == 3
    before = files(tmp_path / "t")
    assert give(("a", 1, 1.0), ("b", 2, None)) == 0 and files(tmp_path / "t") == before
    assert give(("a", 1, 5.0), ("b", 2, None), ("a", 2 * DAY, 4.0)) == 2
    after = files(tmp_path / "t")
    assert {f for f in before if f in after} == {f for f in before if "1970-01-02" in f}
    assert rows(stored) == {("a", 1, 5.0), ("b", 2, None), ("a", DAY, 3.0), ("a", 2 * DAY, 4.0)}
    assert not os.listdir(tmp_path / "t-merges")


def test_merge_of_a_stopped_job_is_finished(spark, tmp_path, monkeypatch):
    stored = table(spark, tmp_path / "t")
    stored.upsert(spark.createDataFrame([("a", 1, 1.0), ("b", 1, 1.0)], SCHEMA))

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(StoredTable, "_replace", stop)
        stored.upsert(spark.createDataFrame([("a", 1, 2.0)], SCHEMA))
    assert rows(stored) == {("a", 1, 1.0), ("b", 1, 1.0)}
    again = table(spark, tmp_path / "t")
    assert rows(again) == {("a", 1, 2.0), ("b", 1, 1.0)}
    again.upsert(spark.createDataFrame([("a", 1, 3.0)], SCHEMA))
    assert rows(table(spark, tmp_path / "t")) == {("a", 1, 3.0), ("b", 1, 1.0)}


@pytest.mark.parametrize("job", [market.ohlcv, market.trades_table, market.candle_upsert, market.technical_indicators])
def test_jobs_keep_their_tables(spark, sf0001, tmp_path, job):
    first = job(spark, sf0001, store=str(tmp_path)).toPandas()
    before = files(tmp_path)
    second = job(spark, sf0001, store=str(tmp_path)).toPandas()
    assert files(tmp_path) == before and len(first) and not mismatches(first, second, None)
