"""Writers of topics and exports.

Topics are folders of JSON lines with a ``key`` and a ``value`` column (the message).
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_messages(messages: DataFrame, path: str, mode: str = "append") -> None:
    """Write keyed messages (key, value, ...) as JSON lines."""
    messages.select("key", "value").write.mode(mode).json(path)


def write_csv(df: DataFrame, path: str) -> None:
    """CSV files with a header row in a folder."""
    df.write.mode("overwrite").option("header", True).csv(path)
