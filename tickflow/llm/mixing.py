"""Mix sources to target weights by systematic sampling.

Every document of a source is expected the same number of times: the source's
target over its size. Running sums of these expected copies, shifted by one
random offset per source, cross an integer once for every copy to emit. The
documents of a source are summed in order of size, so that each stretch of the
sums holds documents of like size and the words taken stay near the target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.llm.shared import WORD

_KEY = ["_source", "_none", "_step", "_salt"]


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Add ``target`` to rows (_source, _none, source_size), one per source.

    Sources in code-point order, null last, take ``weights`` in turn and share
    ``share`` times all words. No target passes ``most`` times its source's
    size; what is over goes to the others by weight.
    """
    by_name = Window.orderBy("_none", "_source")
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weighted = sizes.withColumn("_w", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))
    weighted = weighted.withColumn("_cap", most * F.col("source_size"))
    everyone = Window.partitionBy()
    filling = Window.orderBy(F.col("_cap") / F.col("_w"), "_none", "_source").rowsBetween(Window.unboundedPreceding, -1)
    # The level is what a weight of one gets once every source before this one is full.
    before = F.coalesce(F.sum("_cap").over(filling), F.lit(0.0))
    open_weight = F.sum("_w").over(everyone) - F.coalesce(F.sum("_w").over(filling), F.lit(0.0))
    weighted = weighted.withColumn("_level", (share * F.sum("source_size").over(everyone) - before) / open_weight)
    level = F.max(F.when(F.col("_cap") > F.col("_level") * F.col("_w"), F.col("_level"))).over(everyone)
    target = F.least(F.col("_cap"), F.coalesce(level * F.col("_w"), F.col("_cap")))
    return weighted.withColumn("target", target).drop("_w", "_cap", "_level")


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (3.0, 1.0, 2.0),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 17,
) -> DataFrame:
    """Add to every document how often the mix repeats it.

    Adds ``size`` (words of the text), ``source_size`` and ``target`` (words of
    its source now and in the mix) and ``copies``, from 0 to ``most`` rounded up.
    A null text has no words; documents without words are mixed at their source's
    rate, or left out if the whole source has none. Null is a source of its own.
    Repeated rows are mixed as separate documents. Columns of ``docs`` that bear
    an added name are replaced. The same input and seed give the same mix.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = docs.withColumn("size", words).withColumns({
        "_source": F.coalesce("source", F.lit("")),
        "_none": F.col("source").isNull(),
        # Steps of a hundredth in size; in a large corpus the salt keeps each one small.
        "_step": F.floor(F.log2(F.col("size") + 1) * 64).cast("int"),
        "_salt": F.pmod(F.xxhash64("doc_id"), F.lit(1 + docs.count() // 200_000)).cast("int"),
    })
    counts = sized.groupBy(*_KEY).agg(F.count("*").alias("_n"), F.sum("size").alias("_words"))
    sizes = counts.groupBy("_source", "_none").agg(F.sum("_words").alias("source_size"))
    running = Window.partitionBy("_source", "_none").orderBy("_step", "_salt")
    steps = counts.withColumn("_before", F.sum("_n").over(running) - F.col("_n")).drop("_n", "_words")
    steps = steps.join(source_targets(sizes, weights, share, most), ["_source", "_none"])

    docs_left = sized.drop("source_size", "target", "copies", "_before")
    inside = Window.partitionBy(*_KEY).orderBy("size", "doc_id")
    ranked = docs_left.join(steps, _KEY).withColumn("_rank", F.col("_before") + F.row_number().over(inside))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    crossed = F.floor(rate * F.col("_rank") + offset) - F.floor(rate * (F.col("_rank") - 1) + offset)
    return ranked.withColumn("copies", crossed.cast("int")).drop(*_KEY, "_before", "_rank")


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """One row per copy of a mixed document."""
    return mixed.where("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies"))).drop("_copy")
