"""How quality filters interact: what each removes in every order, and its fair share.

Removing documents is a game of the filters: a coalition of them is worth the number
of documents that fail at least one of its members. The game's potential, computed
recursively from the potentials of the coalitions with one member less, gives each
filter's Shapley value as the potential of all filters minus that of all others. What
a filter does at its place in an order is a difference between two coalitions.

Texts never leave their tasks: a document becomes a few bits, counted by part.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: What separates words.
_SPACES = r"[\x20\x09-\x0D]+"


def quality_failures(text: Column) -> dict[str, Column]:
    """Failure conditions of the filters A to D on a text that isn't null.

    A: fewer than 200 words; B: under half of the words are distinct; C: over 3 % of
    the characters are A-Z; D: a character of ``#$%&*|``.
    """
    words = F.filter(F.split(text, _SPACES), lambda word: word != "")
    capitals = F.octet_length(text) - F.octet_length(F.regexp_replace(text, "[A-Z]+", ""))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * capitals > 3 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def failed_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Count documents by part, failed filters and labels: (part, fails, good, toxic, n).

    ``part`` is ``lang``, empty for null. Bit i of ``fails`` stands for filter i of ABCDE,
    where E fails a text that a document with a smaller ``doc_id`` has too. Null texts are
    empty. Rows with one ``doc_id``, or none, aren't smaller than each other; one
    without comes before all others. A document is ``good`` or ``toxic`` if any of its
    rows in ``labels`` has quality or toxic 1.
    """
    text = F.coalesce("text", F.lit(""))
    bits = [F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate(quality_failures(text).values())]
    slim = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("digest"), sum(bits, F.lit(0)).alias("fails"))
    marks = labels.groupBy("doc_id").agg(*[F.max(F.coalesce(F.col(c) == 1, F.lit(False))).alias(c) for c in ("quality", "toxic")])
    marked = slim.join(marks, "doc_id", "left").withColumns({"good": F.coalesce("quality", F.lit(False)), "toxic": F.coalesce("toxic", F.lit(False))})
    # Copies of one text fail alike, so that thousands of them shrink to a few rows before they meet.
    kind = ["digest", "part", "fails", "good", "toxic"]
    same = marked.groupBy("doc_id", *kind).agg(F.count("*").alias("n")).withColumn("place", F.coalesce("doc_id", F.lit(-(2**63))))
    copies = same.groupBy(*kind).agg(F.sum("n").alias("n"), F.min("place").alias("place"), F.min_by("n", "place").alias("first"))
    earliest = F.col("place") == F.min("place").over(Window.partitionBy("digest"))
    copies = copies.withColumn("first", F.when(earliest, F.col("first")).otherwise(0))
    first = F.struct("fails", F.col("first").alias("n"))
    later = F.struct((F.col("fails") + (1 << len(bits))).alias("fails"), (F.col("n") - F.col("first")).alias("n"))
    split = copies.select("part", "good", "toxic", F.explode(F.array(first, later)).alias("c")).where("c.n > 0")
    return split.groupBy("part", "c.fails", "good", "toxic").agg(F.sum("c.n").alias("n"))


def audit_filters(counts: DataFrame, names: str = "ABCDE") -> DataFrame:
    """What each filter does at each step of every order, per part.

    ``counts`` has rows (part, fails, good, toxic, n) with bit i of ``fails`` set for
    documents that fail filter i of ``names``. Returns for each part, ``filter_order``
    and ``step`` (from 1) the documents ``kept`` after the step, ``removed`` by it,
    ``redundant`` (failing its filter, but gone before), ``unique_fails`` (failing no
    other filter), ``good_lost`` and ``toxic_lost`` among those removed, and
    ``shapley``: what the filter removes summed over all orders.
    """
    grand, orders = (1 << len(names)) - 1, factorial(len(names))

    def worth(which: Column) -> Column:
        """The worth of every coalition, by its bits."""
        removed = [F.sum(F.when(which & (F.col("fails").bitwiseAND(s) != 0), F.col("n")).otherwise(0)) for s in range(grand + 1)]
        return F.array(*removed)

    every = F.lit(True)
    games = counts.groupBy("part").agg(
        F.sum("n").alias("total"), worth(every).alias("all"), worth(F.col("good")).alias("good"), worth(F.col("toxic")).alias("toxic")
    )

    def potential(known: Column, s: Column) -> Column:
        """``known`` with the potential of coalition ``s``, times the number of orders, which keeps it whole."""
        smaller = [F.when(s.bitwiseAND(1 << i) != 0, F.get(known, s - (1 << i))).otherwise(0) for i in range(len(names))]
        worth = F.get("all", s) * orders + sum(smaller, F.lit(0))
        return F.array_append(known, F.call_function("div", worth, F.bit_count(s)))

    start = F.array(F.lit(0).cast("long"))
    games = games.withColumn("potential", F.aggregate(F.sequence(F.lit(1), F.lit(grand)), start, potential))
    sequences = F.explode(F.array(*[F.lit("".join(order)) for order in permutations(names)]))
    steps = games.withColumn("filter_order", sequences).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(names)))))
    place = [F.instr("filter_order", name) for name in names]
    before = sum((F.when(at < F.col("step"), 1 << i).otherwise(0) for i, at in enumerate(place)), F.lit(0))
    own = sum((F.when(at == F.col("step"), 1 << i).otherwise(0) for i, at in enumerate(place)), F.lit(0))
    steps = steps.withColumns({"before": before, "own": own}).withColumn("after", F.col("before") + F.col("own"))
    gain = lambda game: F.get(game, F.col("after")) - F.get(game, F.col("before"))
    return steps.select(
        "part", "filter_order", "step",
        (F.col("total") - F.get("all", F.col("after"))).alias("kept"),
        gain("all").alias("removed"),
        (F.get("all", F.col("own")) - gain("all")).alias("redundant"),
        (F.get("all", F.lit(grand)) - F.get("all", grand - F.col("own"))).alias("unique_fails"),
        gain("good").alias("good_lost"),
        gain("toxic").alias("toxic_lost"),
        (F.get("potential", F.lit(grand)) - F.get("potential", grand - F.col("own"))).alias("shapley"),
    )
