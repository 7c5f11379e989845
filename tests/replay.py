"""Land a table as files in arrival order, so a file stream replays it.

A file stream source takes files oldest first; writing the table in
``parts`` consecutive ranges of its arrival column, one after the other, lets
``maxFilesPerTrigger`` turn each range into a micro-batch in arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def replay_as_files(df: DataFrame, order: str, path: str, parts: int = 8) -> int:
    """Write ``df`` into ``path`` as ``parts`` consecutive ranges of ``order``.

    Range bounds come from approximate quantiles (a handful of numbers on the
    driver); each range is written by its own job so that file times follow the
    order. Returns the number of non-empty ranges written.
    """
    probs = [i / parts for i in range(1, parts)]
    cuts = df.approxQuantile(order, probs, 0.001) if parts > 1 else []
    bounds = sorted(set(cuts))
    edges = [None] + bounds + [None]
    written = 0
    for lo, hi in zip(edges[:-1], edges[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col(order) > F.lit(lo))
        if hi is not None:
            cond = cond & (F.col(order) <= F.lit(hi))
        if lo is None:
            cond = cond | F.col(order).isNull()
        part = df.filter(cond)
        part.coalesce(1).sortWithinPartitions(order).write.mode("append").parquet(path)
        written += 1
    return written
