"""Stages of the corpus pipeline on texts that are made up for the test."""

from __future__ import annotations

import os
import random
import sys

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_texts_stay_without_known_languages(spark):
    docs = spark.createDataFrame([(1, "a text", None, "s", 6), (2, "12 …", None, "s", 4), (3, None, None, "s", 0)], SCHEMA)
    assert [r.doc_id for r in pipeline.keep_known_languages(spark, docs, "").collect()] == [1]


def test_texts_in_three_languages_stay(spark):
    syllables = {"aa": ["ka", "lo", "mi"], "bb": ["sch", "ung", "ein"], "cc": ["eau", "ille", "que"]}
    pick = random.Random(2)
    prose = lambda lang: " ".join("".join(pick.choices(syllables[lang], k=3)) for _ in range(20))
    rows = [(i, prose(lang), lang, "s", 0) for i in range(90) for lang in [sorted(syllables)[i % 3]]]
    mixed = (90, " ".join(map(prose, syllables)), None, "s", 0)
    docs = spark.createDataFrame([*rows, mixed], SCHEMA)
    assert pipeline.keep_known_languages(spark, docs, "").where("doc_id = 90").count() == 1


def test_texts_without_id_keep_their_passages(spark):
    docs = spark.createDataFrame([(1, "a text", None, "s", 6), (None, "another", None, "s", 7)], SCHEMA)
    assert {r.text for r in pipeline.remove_repeated_passages(spark, docs, "").collect()} == {"a text", "another"}
