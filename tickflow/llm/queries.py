"""The corpus operators over a folder of tables, with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.filter_audit import audit_filters, failed_filters
from tickflow.llm.language import label_languages, learn_languages
from tickflow.llm.mixing import mix_sources
from tickflow.llm.near_texts import near_duplicates
from tickflow.llm.near_vectors import near_duplicate_vectors
from tickflow.llm.packing import pack_documents
from tickflow.llm.pages import extract_main_text
from tickflow.llm.repeats import remove_repeats
from tickflow.llm.rollup import commit_batch, count_tokens, current_counts, signed_changes, token_totals
from tickflow.llm.shared import stored, table
from tickflow.llm.toxicity import learn_toxicity, score_toxicity
from tickflow.llm.url_filters import Rules, judge_urls, learn_urls
from tickflow.llm.vector_codes import compress, with_label_error
from tickflow.llm.vector_search import nearest
from tickflow.session import run_folder


def _fold(folds: int):
    """Which of ``folds`` equal parts a document is in, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document stands in training sequences of 2048 tokens."""
    return pack_documents(table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    labels = table(spark, folder, "labels").select("doc_id", "toxic")
    model = learn_toxicity(docs.join(labels.where(_fold(5) != 0), "doc_id"))
    scored = score_toxicity(docs, model)
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", predicted.alias("predicted"))


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page."""
    return extract_main_text(table(spark, folder, "pages"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of 1.5 times the corpus takes, sources weighing 3, 1, 2 in turn."""
    mixed = mix_sources(table(spark, folder, "documents"))
    taken = F.col("copies") * F.col("size")
    return mixed.select("doc_id", "size", "source_size", "target", taken.alias("taken"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of those whose language is known."""
    docs = table(spark, folder, "documents")
    held_out = _fold(4) == 2
    labelled = label_languages(docs, learn_languages(docs.where(~held_out)))
    return labelled.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def token_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer, kept over several batches of changes.

    The first delivery lacks an eighth of the documents and has half of the text of
    another. The second brings both and withdraws a third eighth; it arrives twice.
    The last one returns what was withdrawn.
    """
    root = run_folder(spark, "llm/rollup")
    docs = table(spark, folder, "documents")
    part = F.coalesce(_fold(8), F.lit(7))
    half = F.when(part == 1, F.expr("left(text, cast(length(text) / 2 as int))")).otherwise(F.col("text"))
    counts = stored(count_tokens(docs), "counts")
    early = count_tokens(docs.where(part != 0).withColumn("text", half))
    commit_batch(signed_changes(current_counts(spark, root), early), root, "first delivery")
    second = stored(signed_changes(current_counts(spark, root), counts.where(part != 2)), "second")
    for _ in range(2):
        commit_batch(second, root, "second delivery")
    commit_batch(signed_changes(current_counts(spark, root), counts), root, "third delivery")
    return token_totals(spark, root)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles; the first of each is kept."""
    groups = near_duplicates(table(spark, folder, "documents"), words=3, percent=85)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 50-byte passages of earlier ones."""
    cleaned = remove_repeats(table(spark, folder, "documents"))
    digest = F.sha2("kept", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", digest)


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every twentieth vector."""
    return nearest(table(spark, folder, "embeddings"), F.col("id") % 20 == 0)


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors with a cosine of 0.95 or more; the first of each is kept."""
    groups = near_duplicate_vectors(table(spark, folder, "embeddings"))
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which web pages to leave out by their address, with four rules that go before the classifier."""
    rules = Rules(allow=["example.net/en/", "org/fr/"], block=["net/", "example.com/de/"])
    judged = judge_urls(table(spark, folder, "pages"), rules, learn_urls())
    return judged.select("page_id", "host", "path", "rule", "verdict")


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector as 16 bytes in hexadecimal, with the error of its code and that of its label's."""
    coded, books = compress(table(spark, folder, "embeddings"))
    code = F.array_join(F.transform("codes", lambda x: F.lower(F.lpad(F.hex(x), 2, "0"))), "")
    named = with_label_error(coded).withColumns({"code": code, "codebooks_sha256": F.lit(books.digest())})
    return named.select("vec_id", "code", "error", "label_error", "codebooks_sha256")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove from each language in every order, and each one's share."""
    return audit_filters(failed_filters(table(spark, folder, "documents"), table(spark, folder, "labels")))
