"""Live inference: predict each new window of a stream of feature rows, once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tickflow.operators.keys import latest_by_key
from tickflow.operators.regression import prediction_rows
from tickflow.schemas import PREDICTION_KEY
from tickflow.session import materialize
from tickflow.sources.stored import StoredTable


def prediction_writer(table: StoredTable, models: DataFrame) -> Callable[[DataFrame, int], None]:
    """foreachBatch function that predicts the windows of a micro-batch that ``table`` hasn't yet.

    A retried batch finds what it stored before and adds the rest.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = latest_by_key(batch, ["pair", "window_start_ms"], [])
        made = materialize(prediction_rows(rows, models))
        if not made.isEmpty():
            seen = table.read(made).select(PREDICTION_KEY)
            table.upsert(made.join(seen, PREDICTION_KEY, "left_anti"))

    return write
