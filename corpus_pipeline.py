"""Prepare a corpus for training, from raw documents to packed sequences.

Each stage works on all that the one before it kept. It gets the session, its
documents and the folder of tables, and returns a DataFrame, which is written as
Parquet before the next stage reads it. All but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.language import UNKNOWN, label_languages, learn_languages
from tickflow.llm.mixing import mix_sources, repeat_documents
from tickflow.llm.near_texts import near_duplicates
from tickflow.llm.packing import pack_documents
from tickflow.llm.repeats import remove_repeats
from tickflow.llm.shared import stored, table

#: Mean probability of its words' likeliest languages below which a text is in no known language.
LEAST_CERTAIN = 0.5


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose ``doc_id`` isn't among ``ids``."""
    return docs.join(ids.select("doc_id").distinct().hint("shuffle_hash"), "doc_id", "left_anti").select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject documents without letters and those whose words are in no known language.

    If no document tells its language, only those without letters go.
    """
    model = learn_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    labelled = label_languages(docs, model)
    return _without(docs, labelled.where((F.col("lang_pred") == UNKNOWN) | (F.col("certainty") < LEAST_CERTAIN)))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates, and of rows with one ``doc_id`` a single one."""
    groups = near_duplicates(docs)
    kept = _without(docs, groups.where("doc_id <> component_id"))
    repeated = docs.groupBy("doc_id").count().where("count > 1").select("doc_id")
    if not repeated.head():
        return kept
    return _without(kept, repeated).union(kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]))


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document has; a document of which nothing is left goes.

    Rows without ``doc_id`` have no place in that order and stay as they are.
    """
    left = remove_repeats(docs, as_text=True).where("n_removed = 0 or kept <> ''")
    cleaned = left.withColumn("text", F.when(F.col("n_bytes") > 0, F.col("kept")).otherwise(""))
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns).union(docs.where("doc_id is null"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the sources come near their target weights."""
    return repeat_documents(mix_sources(docs)).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document with their places in sequences of 2048."""
    return pack_documents(docs, tokens=True)


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_each),
    ("repeated passage removal", remove_repeated_passages),
    ("source mixing", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``folder``; returns what packing returns."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
