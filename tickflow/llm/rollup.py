"""Token counts by source, language and tokenizer version, kept by signed deltas.

A batch of changes is a set of signed rows: +1 for a document's count that came,
-1 for one that went, and both for a revised document. Totals only add them up,
so no batch reads the corpus again. A batch counts once its commit row is
written; one that was cut short stays unseen, and one that is sent again changes
nothing.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.shared import map_batches
from tickflow.llm.tokens import VOCABULARY, encode_text, encoder, shared_vocabulary

_COUNT = ["doc_id", "source", "lang", "tokenizer", "n_tokens"]
_TOTAL = ["source", "lang", "tokenizer"]
_CHANGES = "doc_id long, source string, lang string, tokenizer string, n_tokens long, sign long, batch string, attempt string"
_DELTAS = "source string, lang string, tokenizer string, documents long, tokens long, batch string, attempt string"
_COMMITS = "batch string, attempt string"


def count_tokens(docs: DataFrame, vocabulary: str | None = None, tokenizer: str = VOCABULARY) -> DataFrame:
    """Tokens of every text: rows (doc_id, source, lang, tokenizer, n_tokens).

    A null or empty text has none. ``tokenizer`` names the version that counted.
    """
    ranks = shared_vocabulary(docs.sparkSession, vocabulary)

    def count(batch: dict) -> dict:
        encode = partial(encode_text, encoder(ranks.value))
        lengths = [len(encode(text.as_py() or "")) for text in batch["text"]]
        return {n: batch[n] for n in ("doc_id", "source", "lang")} | {"n_tokens": lengths}

    columns = [F.col("doc_id").cast("long").alias("doc_id"), "source", "lang", "text"]
    counted = map_batches(docs.select(*columns), count, "doc_id long, source string, lang string, n_tokens long")
    return counted.withColumn("tokenizer", F.lit(tokenizer)).select(_COUNT)


def signed_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """What turns the counts ``before`` into ``after``: those rows with ``sign``.

    A row held equally often on both sides gives nothing; a repeated row gives a
    sign beyond one.
    """
    both = before.select(*_COUNT, F.lit(-1).alias("sign")).unionByName(after.select(*_COUNT, F.lit(1).alias("sign")))
    return both.groupBy(*_COUNT).agg(F.sum("sign").alias("sign")).where("sign <> 0")


def commit_batch(changes: DataFrame, root: str, batch: str) -> bool:
    """Add a batch of signed changes to the rollup in the folder ``root``, once.

    Returns whether it was added: a ``batch`` that is committed already is left as
    it is. One writer at a time may commit the same batch.
    """
    spark = changes.sparkSession
    if _read(spark, f"{root}/commits", _COMMITS).where(F.col("batch") == batch).head():
        return False
    attempt = uuid.uuid4().hex
    mark = {"batch": F.lit(batch), "attempt": F.lit(attempt)}
    changes.withColumns(mark).write.mode("append").parquet(f"{root}/changes")
    kept = _read(spark, f"{root}/changes", _CHANGES).where(F.col("attempt") == attempt)
    deltas = kept.groupBy(*_TOTAL).agg(
        F.sum("sign").alias("documents"), F.sum(F.col("sign") * F.col("n_tokens")).alias("tokens")
    )
    deltas.withColumns(mark).write.mode("append").parquet(f"{root}/deltas")
    spark.range(1).select(*[c.alias(n) for n, c in mark.items()]).write.mode("append").parquet(f"{root}/commits")
    return True


def token_totals(spark: SparkSession, root: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer after all committed batches.

    Null sources and languages have totals of their own; a total without
    documents is left out.
    """
    committed = _committed(spark, root, "deltas", _DELTAS).groupBy(*_TOTAL)
    return committed.agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents <> 0")


def current_counts(spark: SparkSession, root: str) -> DataFrame:
    """Each document's counts after all committed batches, as ``count_tokens`` returns them."""
    kept = _committed(spark, root, "changes", _CHANGES).groupBy(*_COUNT).agg(F.sum("sign").alias("n"))
    return kept.where("n > 0").withColumn("_", F.explode(F.sequence(F.lit(1), F.col("n")))).select(_COUNT)


def _committed(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    # Should two writers have committed a batch at once, one of their attempts counts.
    commits = _read(spark, f"{root}/commits", _COMMITS).groupBy("batch").agg(F.min("attempt").alias("attempt"))
    return _read(spark, f"{root}/{name}", schema).join(commits, ["batch", "attempt"])


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, empty where nothing has been written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
