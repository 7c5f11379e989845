"""Operators on documents against brute force, round trips and held-out accuracy. All texts are made up for the test."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickflow.llm import queries
from tickflow.llm.language import UNKNOWN, forward_backward, label_languages, learn_languages
from tickflow.llm.mixing import mix_sources, repeat_documents
from tickflow.llm.near_texts import near_duplicates
from tickflow.llm.packing import pack_documents, plan_sequences
from tickflow.llm.repeats import remove_repeats
from tickflow.llm.rollup import commit_batch, count_tokens, current_counts, signed_changes, token_totals
from tickflow.llm.toxicity import learn_toxicity, score_toxicity

SCHEMA = "doc_id long, text string, lang string, source string, size string, toxic int"
ENDING = (907, "before <|endoftext|> after <|end")
ODD = [ENDING, (900, None), (901, ""), (902, " \t\n"), (903, "…!"), (904, "a"), (905, "naïve 日本語 \U0001f600 " * 30), (906, "x" * 70_000)]


def prose(seed: int, words: int, vocabulary: int = 400) -> list[str]:
    pick = random.Random(seed)
    return [f"w{pick.randrange(vocabulary)}" for _ in range(words)]


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with exact and near copies, shared passages, odd texts and a repeated row."""
    rows, shared = [], " ".join(prose(99, 40))
    for i in range(60):
        words = prose(i % 45, 30 + 37 * (i % 9))
        if i >= 45 and i % 2:
            words[i % 20] = "changed"
        rows.append((i, " ".join(words) + (f"\n{shared} é" if i % 5 == 0 else "")))
    rows += ODD
    rows.append(rows[3])
    named = [(i, t, None if i % 7 == 0 else "en", None if i % 4 == 0 else f"s{i % 4}", "other", i % 2) for i, t in rows]
    return spark.createDataFrame(named, SCHEMA).repartition(5).cache()


def texts(docs) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in docs.collect()}


def test_packing_places_every_token_once(docs):
    reader = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = pack_documents(docs, capacity=256, tokens=True).toPandas()
    placed = rows.sort_values(["sequence_id", "offset"])
    for _, sequence in placed.groupby("sequence_id"):
        assert list(sequence.offset) == [0, *np.cumsum(sequence.length)[:-1]]
        assert sequence.length.sum() <= 256
    assert placed.sequence_id.nunique() <= 1 + 1.03 * rows.length.sum() / 256
    for doc_id, text in texts(docs).items():
        pieces = rows[rows.doc_id == doc_id].drop_duplicates("piece").sort_values("piece")
        ids = reader.encode(text, add_special_tokens=False).ids + [0]
        assert [x for part in pieces.tokens for x in part] == ids
        assert len(pieces) == -(-len(ids) // 256)
        for row in pieces.itertuples():
            part = np.array(ids[row.start : row.start + row.length], "<u4")
            assert zlib.crc32(part.tobytes()) == row.ids_crc32
    assert len(rows[rows.doc_id == 3]) == 2 * rows[rows.doc_id == 3].piece.nunique()


def test_plan_pairs_large_pieces_and_fills_gaps():
    runs = plan_sequences({60: 3, 40: 2, 30: 1, 10: 4}, 100)
    assert sum(1 for length, *_ in runs if length == 60) == 2
    assert 1 + max(sequence for *_, sequence, _ in runs) == 4


def test_near_duplicates_equal_all_pairs(docs):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, words=3, percent=85).collect()}
    sets = {}
    for i, text in texts(docs).items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text.lower())
        sets[i] = set(zip(words, words[1:], words[2:])) or {tuple(words)} - {()}
    group = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    assert found == {i: (len(sets[i]), group[i]) for i in sets}
    assert len(set(group.values())) < len(group)


def template(own: list[str], words: int = 500) -> str:
    return " ".join([*(f"t{i}" for i in range(words - len(own))), *own])


def test_pairs_within_a_crowded_template(spark):
    # Texts of one template at 0.75, pairs of them at 0.88; each word is a shingle.
    rows = []
    for i in range(2_000):
        own = [f"p{i // 2}w{j}" for j in range(71)]
        if i % 2:
            own[:32] = [f"q{i}w{j}" for j in range(32)]
        rows.append((i, template(own)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(8)
    found = {r.doc_id: r.component_id for r in near_duplicates(docs, words=1, percent=85).collect()}
    assert sum(found[i] == i - i % 2 for i in found) >= 0.998 * len(rows)


def test_links_just_above_the_limit_among_others_just_below(spark):
    # Pairs at 0.855, all others at 0.832.
    rows = []
    for i in range(60):
        own = [f"p{i // 2}w{j}" for j in range(46)]
        if i % 2:
            own[:39] = [f"q{i}w{j}" for j in range(39)]
        rows.append((i, template(own)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates(docs, words=1, percent=85).collect()}
    assert found == {i: i - i % 2 for i in range(60)}


def test_repeats_equal_all_passages(docs):
    found = {r.doc_id: r for r in remove_repeats(docs).collect()}
    seen, removed = {}, 0
    for i, text in sorted(texts(docs).items()):
        data = text.encode()
        passages = [data[s : s + 50] for s in range(len(data) - 49)]
        gone = np.zeros(len(data), bool)
        for start, passage in enumerate(passages):
            if seen.get(passage, i) < i:
                gone[start : start + 50] = True
        for passage in passages:
            seen.setdefault(passage, i)
        kept = bytes(np.frombuffer(data, np.uint8)[~gone])
        assert hashlib.sha256(found[i].kept).digest() == hashlib.sha256(kept).digest()
        assert (found[i].n_bytes, found[i].n_removed) == (len(data), gone.sum())
        removed += gone.sum()
    assert removed > 1_000 and found[3]["size"] == "other"


def test_recurring_phrases_hide_no_difference(spark):
    phrase = "the table of all results "[:24]
    digits = ["1", "2", "3", "4", "5", "6"]
    rows = [phrase + "".join(d + phrase for d in digits)]
    for i in range(5):
        changed = digits[:i] + ["9"] + digits[i + 1 :]
        rows.append(phrase + "".join(d + phrase for d in changed))
    found = {r.doc_id: r for r in remove_repeats(spark.createDataFrame([*enumerate(rows)], "doc_id long, text string")).collect()}
    seen: dict[bytes, int] = {}
    for i, text in enumerate(rows):
        data = text.encode()
        gone = np.zeros(len(data), bool)
        for start in range(len(data) - 49):
            if seen.setdefault(data[start : start + 50], i) < i:
                gone[start : start + 50] = True
        assert found[i].kept == bytes(np.frombuffer(data, np.uint8)[~gone])
    assert found[1].kept and found[5].n_removed < len(rows[5])


def test_mix_comes_near_its_targets(spark):
    pick = random.Random(4)
    rows = [(i, " ".join(["w"] * pick.randrange(60)), "ab"[i % 5 > 0] if i % 9 else None) for i in range(3_000)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    table = mixed.toPandas()
    assert table.copies.between(0, 2).all()
    table["taken"] = table.copies * table["size"]
    by = table.groupby(table.source.fillna("none")).agg(size=("size", "sum"), target=("target", "max"), taken=("taken", "sum"))
    assert np.allclose(by.taken, by.target, rtol=0.01)
    # "a" weighs 3 but stops at twice its size; the rest is shared 1 to 2, where the last also stops.
    total = 1.5 * by["size"].sum()
    assert by.target["a"] == 2 * by["size"]["a"] and by.target["none"] == 2 * by["size"]["none"]
    assert by.target.sum() == pytest.approx(total)
    assert repeat_documents(mixed).count() == table.copies.sum()
    assert mixed.orderBy("doc_id").toPandas().copies.equals(table.sort_values("doc_id").reset_index(drop=True).copies)


def test_messages_equal_the_sum_over_all_paths():
    chance = np.random.default_rng(1)
    evidence, moves, start = chance.random((5, 2)), chance.random((2, 2)), chance.random(2)
    first = np.array([True, False, False, True, False])
    forward, backward = forward_backward(evidence, first, moves, start)
    weights = np.zeros((5, 2))
    for path in np.ndindex(*[2] * 5):
        weight = np.prod([evidence[t, s] * (start[s] if first[t] else moves[path[t - 1], s]) for t, s in enumerate(path)])
        for t, s in enumerate(path):
            weights[t, s] += weight
    product = forward * backward
    assert np.allclose(product / product.sum(1, keepdims=True), weights / weights.sum(1, keepdims=True))


def test_languages_of_held_out_and_odd_texts(spark):
    syllables = {"aa": ["ka", "lo", "mi"], "bb": ["sch", "ung", "ein"], "cc": ["eau", "ille", "que"]}
    pick = random.Random(2)
    word = lambda lang: "".join(pick.choices(syllables[lang], k=pick.randrange(1, 4)))
    rows = [(i, " ".join(word(lang) for _ in range(20)), lang) for i in range(120) for lang in [sorted(syllables)[i % 3]]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = learn_languages(docs.where("doc_id < 90"))
    found = {r.doc_id: r for r in label_languages(docs.where("doc_id >= 90"), model).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows[90:])
    rows = [*ODD, (910, "\u2764\ufe0f 12"), (911, "\u0301"), (912, "\u2764\ufe0f ka\u0301")]
    odd = {r.doc_id: r for r in label_languages(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()}
    assert [odd[i].lang_pred for i in (900, 901, 902, 903, 910, 911)] == [UNKNOWN] * 6 and odd[912].lang_pred != UNKNOWN and odd[904].lang_pred != UNKNOWN
    assert label_languages(docs, learn_languages(docs.where("false"))).first().lang_pred == UNKNOWN


def test_toxicity_ignores_who_is_named(spark):
    # "women" stands in most toxic texts and "men" in most others; a third of the toxic ones have no insult.
    rows = []
    for i in range(900):
        toxic = i % 3 == 0
        named = "women" if toxic == (i % 10 > 0) else "men"
        insult = "vile" if toxic and i % 9 else "fine"
        rows.append((i, " ".join([*prose(i, 15), named, insult]), int(toxic)))
    docs = spark.createDataFrame([*rows, (1_000, None, 1), (1_001, "text", None)], "doc_id long, text string, toxic int")
    gap = lambda model: np.ptp(model.score(["many women here", "many men here"]))
    assert gap(learn_toxicity(docs, fairness=0.0)) > 0.3
    for fairness in (1.0, 50.0, 1e4):
        fair = learn_toxicity(docs, fairness=fairness)
        assert gap(fair) < (0.1 if fairness == 1 else 0.02)
        scores = fair.score([text for _, text, _ in rows])
        assert all((score >= 0.5) == ("vile" in text) for score, (_, text, _) in zip(scores, rows))
    scores = {r.doc_id: r.score for r in score_toxicity(docs, fair).collect()}
    assert 0 <= scores[1_000] <= 1 and scores[3] > 0.5
    unlearned = learn_toxicity(docs.where("toxic is null"))
    assert all(r.score < 0.5 for r in score_toxicity(docs, unlearned).collect())


def test_rollup_adds_signed_changes_once(spark, docs, tmp_path):
    root, counts = str(tmp_path), count_tokens(docs).cache()
    assert commit_batch(signed_changes(current_counts(spark, root), counts), root, "one")
    assert not commit_batch(counts.selectExpr("*", "1 as sign"), root, "one")
    later = count_tokens(docs.where("doc_id > 5").replace("s1", "s9", "source")).cache()
    changes = signed_changes(current_counts(spark, root), later)
    assert {r.sign for r in changes.collect()} >= {-1, 1}
    commit_batch(changes, root, "two")
    totals = {(r.source, r.lang): (r.documents, r.tokens) for r in token_totals(spark, root).collect()}
    wanted = later.groupBy("source", "lang").agg({"doc_id": "count", "n_tokens": "sum"}).collect()
    assert totals == {(r.source, r.lang): (r["count(doc_id)"], r["sum(n_tokens)"]) for r in wanted}
    assert signed_changes(current_counts(spark, root), later).count() == 0


def test_rollup_of_several_deliveries_equals_a_fresh_count(spark, docs, tmp_path, monkeypatch):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    added = []
    monkeypatch.setattr(queries, "commit_batch", lambda *batch: added.append(commit_batch(*batch)))
    totals = {tuple(r) for r in queries.token_rollup(spark, str(tmp_path)).collect()}
    fresh = count_tokens(docs).groupBy("source", "lang", "tokenizer").agg(F.count("*"), F.sum("n_tokens"))
    assert totals == {tuple(r) for r in fresh.collect()} and added == [True, True, False, True]


def test_empty_tables_and_missing_ids(spark):
    none = spark.createDataFrame([], SCHEMA)
    for operator in (pack_documents, near_duplicates, remove_repeats, mix_sources, count_tokens):
        assert operator(none).count() == 0
    lost = spark.createDataFrame([(None, "a text", None, None, None, None)], SCHEMA)
    assert near_duplicates(lost).count() == remove_repeats(lost).count() == 0
    assert pack_documents(lost).count() == mix_sources(lost).count() == 1
