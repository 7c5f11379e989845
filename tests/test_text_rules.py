"""Text and configuration rules at their edges. All values are made up for the test."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tickflow.functions.scalars import parse_decimal_text
from tickflow.operators.indicators import IndicatorConfig, obv_all_time
from tickflow.operators.predictions import pair_check
from tickflow.sources.tables import read_if_present


def test_line_breaks_are_part_of_no_number_or_pair(spark):
    texts = spark.createDataFrame([("1.5\u0085",), ("1.5\u2028",), (" 2.5\n",), ("ABC\n",), ("ABC",)], "t string")
    rows = texts.select(parse_decimal_text(F.col("t")).alias("number"), *pair_check(F.col("t"))).collect()
    assert [r.number for r in rows] == [None, None, 2.5, None, None]
    assert [r.valid for r in rows] == [False, False, False, False, True]


def test_volume_balance_is_unknown_from_a_missing_first_close_on(spark):
    rows = [("P", 60, i * 60_000, (i + 1) * 60_000, 1.0, 1.0, 1.0, close, 5.0) for i, close in enumerate([float("nan"), 2.0, 3.0])]
    names = "pair string, candle_seconds int, window_start_ms long, window_end_ms long, open double, high double, low double, close double, volume double"
    assert [r.obv for r in obv_all_time(spark.createDataFrame(rows, names)).collect()] == [None] * 3


def test_indicator_settings_nest_and_reject_unknown_names():
    config = IndicatorConfig.from_dict({"indicators": {"stoch": {"enabled": False}, "sma": {"periods": [5]}}, "max_candles": 50})
    assert config.stochastic is None and config.sma == (5,) and config.max_candles == 50
    with pytest.raises(ValueError, match="smaa"):
        IndicatorConfig.from_dict({"smaa": {}})


def test_only_a_missing_table_reads_as_empty(spark, tmp_path):
    assert read_if_present(spark, f"{tmp_path}/none", "a int").count() == 0
    (tmp_path / "t").mkdir()
    with pytest.raises(AnalysisException):
        read_if_present(spark, f"{tmp_path}/t", "no such type")
