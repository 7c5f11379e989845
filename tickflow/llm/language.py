"""Language identification with a linear-chain conditional random field over words.

Each word of a text gets a language. Its evidence is learned weights of its
character n-grams, of those at its beginning and end (affixes) and of the word
itself (lexicon); learned transitions tie it to its neighbours. Forward-backward
gives every word's probabilities, so a text that switches language keeps a label
for each part, and the text's language is the one that most of its letters have.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm.letters import Words, mixed
from tickflow.llm.shared import map_batches, slices

#: Returned for texts without a letter.
UNKNOWN = "und"

_BUCKETS = 1 << 17
_GRAMS = (1, 2, 3)


def forward_backward(evidence: np.ndarray, first: np.ndarray, moves: np.ndarray, start: np.ndarray):
    """Forward and backward messages of many chains laid end to end.

    ``evidence`` (n, k) holds each step's factors, ``first`` marks where a chain
    begins, ``moves`` (k, k) and ``start`` (k) are the factors of transitions and
    beginnings. The steps are cut into blocks: the product over each block is taken
    for all blocks at once, then messages pass from block to block, then within all
    blocks at once. Messages are scaled to sum to one.
    """
    n, k = evidence.shape
    length = max(1, int(np.sqrt(n)))
    blocks = -(-n // length)
    step = np.where(np.append(first, np.ones(blocks * length - n, bool))[:, None, None], start, moves)
    step = step * np.concatenate([evidence, np.ones((blocks * length - n, k))])[:, None, :]
    step = step.reshape(blocks, length, k, k)
    whole = step[:, 0]
    for i in range(1, length):
        whole = whole @ step[:, i]
        whole /= whole.sum((1, 2), keepdims=True)
    ahead, behind = np.empty((blocks, k)), np.empty((blocks, k))
    message = np.full(k, 1 / k)
    for i in range(blocks):
        ahead[i] = message
        message = message @ whole[i]
        message /= message.sum()
    message = np.ones(k)
    for i in range(blocks - 1, -1, -1):
        behind[i] = message
        message = whole[i] @ message
        message /= message.sum()
    forward, backward = np.empty((blocks, length, k)), np.empty((blocks, length, k))
    for i in range(length):
        ahead = (ahead[:, None] @ step[:, i])[:, 0]
        ahead /= ahead.sum(1, keepdims=True)
        forward[:, i] = ahead
    for i in range(length - 1, -1, -1):
        backward[:, i] = behind
        behind = (step[:, i] @ behind[:, :, None])[:, :, 0]
        behind /= behind.sum(1, keepdims=True)
    return forward.reshape(-1, k)[:n], backward.reshape(-1, k)[:n]


def _shares(product: np.ndarray) -> np.ndarray:
    return product / product.sum(1, keepdims=True)


@dataclass
class LanguageModel:
    """Learned languages and weights; a few MB whatever the corpus."""

    languages: list[str]
    grams: np.ndarray
    lexicon: np.ndarray
    moves: np.ndarray
    start: np.ndarray

    @staticmethod
    def features(words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Buckets of the n-grams from each place of ``words.codes`` on, and of each word.

        The 0 on either side belongs to the word, so that n-grams tell affixes. An
        n-gram that would leave its word has bucket 0.
        """
        codes = words.codes.astype(np.uint64)
        places = len(codes) - 1
        last = np.repeat(words.starts + words.lengths + 1, words.lengths + 1)
        grams = np.zeros((len(_GRAMS), places), np.int64)
        value = np.zeros(places, np.uint64)
        for i in range(max(_GRAMS)):
            shifted = np.zeros(places, np.uint64)
            shifted[: len(codes) - i] = codes[i : i + places]
            value = mixed(value + shifted + np.uint64(i + 1))
            if i + 1 in _GRAMS:
                inside = np.arange(places) + i <= last
                grams[_GRAMS.index(i + 1)] = np.where(inside, (value % np.uint64(_BUCKETS - 1)).astype(np.int64) + 1, 0)
        return grams, (words.hashes() % np.uint64(_BUCKETS)).astype(np.int64)

    def evidence(self, words: Words, grams: np.ndarray, lexicon: np.ndarray) -> np.ndarray:
        total = self.grams[grams[0]]
        for row in grams[1:]:
            total += self.grams[row]
        score = np.add.reduceat(total, words.starts) / np.sqrt(words.lengths + 1)[:, None] + self.lexicon[lexicon]
        return np.exp(score - score.max(1, keepdims=True)).astype(float) + 1e-9

    def word_shares(self, words: Words) -> np.ndarray:
        """Probability of each language for each word."""
        evidence = self.evidence(words, *self.features(words))
        first = np.append(True, words.text_of[1:] != words.text_of[:-1])
        forward, backward = forward_backward(evidence, first, np.exp(self.moves), np.exp(self.start))
        return _shares(forward * backward)

    def label(self, texts: list[str | None]) -> tuple[list[str], list[float], list[float]]:
        """Language of each text, its probability, and that of each word's likeliest language."""
        words = Words(texts)
        totals, sure = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        if len(words.starts) and self.languages:
            letters = self.word_shares(words) * words.lengths[:, None]
            begins = np.flatnonzero(np.append(True, words.text_of[1:] != words.text_of[:-1]))
            totals[words.text_of[begins]] = np.add.reduceat(letters, begins)
            sure[words.text_of[begins]] = np.add.reduceat(letters.max(1), begins)
        size = totals.sum(1)
        known = size > 0
        best = totals.argmax(1) if self.languages else np.zeros(len(texts), int)
        score = np.where(known, totals.max(1, initial=0) / np.where(known, size, 1), 0.0)
        return [self.languages[i] if k else UNKNOWN for i, k in zip(best, known)], score.clip(0, 1).tolist(), (sure / np.where(known, size, 1)).clip(0, 1).tolist()


def learn_languages(docs: DataFrame, rows: int = 1_500, characters: int = 600, seed: int = 5) -> LanguageModel:
    """Learn from texts with a ``lang``: about ``rows`` passages of each language.

    Whole texts are cut into passages of ``characters`` characters, each of which is as
    likely to be taken as any other of its language. Rows without text or language teach
    nothing. Passages are strung together in random order, so the transitions see
    languages change within a text.
    """
    known = docs.where("lang is not null and text is not null").withColumn("lang", F.col("lang").cast("string"))
    known = known.withColumn("passages", F.greatest(F.ceil(F.length("text") / characters), F.lit(1)).cast("int"))
    counts = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.sum("passages").alias("n")).collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], np.zeros((1, 0)), np.zeros((1, 0)), np.zeros((0, 0)), np.zeros(0))
    least = F.create_map(*[F.lit(x) for lang in languages for x in (lang, int((1 << 20) * min(1.0, rows / counts[lang])))])
    chance = lambda place: F.pmod(F.xxhash64("doc_id", place, F.lit(seed)), F.lit(1 << 20))
    places = F.filter(F.sequence(F.lit(0), F.col("passages") - 1), lambda place: chance(place) < F.col("least"))
    picked = known.withColumn("least", least[F.col("lang")]).select("doc_id", "lang", "text", F.explode(places).alias("place"))
    passage = F.substring("text", F.col("place") * characters + 1, F.lit(characters)).alias("t")
    sample = sorted(picked.select("doc_id", "place", "lang", passage).limit(2 * rows * len(languages)).collect(), key=str)
    order = np.random.default_rng(seed).permutation(len(sample))
    texts = [sample[i]["t"] for i in order]
    labels = np.array([languages.index(sample[i]["lang"]) for i in order])
    return _fit(languages, texts, labels)


def _fit(languages: list[str], texts: list[str], labels: np.ndarray, passes: int = 3, together: int = 100) -> LanguageModel:
    """Maximise the likelihood of the labels by AdaGrad, a chain of ``together`` passages at a time."""
    k = len(languages)
    model = LanguageModel(languages, np.zeros((_BUCKETS, k), np.float32), np.zeros((_BUCKETS, k), np.float32), np.zeros((k, k)), np.zeros(k))
    weights = [model.grams, model.lexicon, model.moves, model.start]
    seen = [np.full(w.shape, 1e-2) for w in weights]

    def step(i: int, rows, slope: np.ndarray) -> None:
        seen[i][rows] += slope**2
        weights[i][rows] += 0.3 * slope / np.sqrt(seen[i][rows])

    chains = []
    for at in range(0, len(texts), together):
        words = Words(texts[at : at + together])
        if len(words.starts):
            chains.append((words, labels[at : at + together][words.text_of], *model.features(words)))
    for _ in range(passes):
        for words, truth, grams, lexicon in chains:
            evidence = model.evidence(words, grams, lexicon)
            first = np.arange(len(truth)) == 0
            moves = np.exp(model.moves)
            forward, backward = forward_backward(evidence, first, moves, np.exp(model.start))
            slope = -_shares(forward * backward)
            slope[np.arange(len(truth)), truth] += 1
            slope /= len(truth) ** 0.5
            pairs = forward[:-1, :, None] * moves * (evidence * backward)[1:, None, :]
            change = -(pairs / np.maximum(pairs.sum((1, 2), keepdims=True), 1e-300)).sum(0)
            np.add.at(change, (truth[:-1], truth[1:]), 1)
            step(2, slice(None), change / len(truth) ** 0.5 - 1e-3 * model.moves)
            step(3, slice(None), slope[0])
            spread = np.repeat(slope / np.sqrt(words.lengths + 1)[:, None], words.lengths + 1, axis=0)
            for i, at, by in ((0, grams.ravel(), np.tile(spread, (len(grams), 1))), (1, lexicon, slope)):
                rows, where = np.unique(at, return_inverse=True)
                step(i, rows, np.stack([np.bincount(where, by[:, j], len(rows)) for j in range(k)], 1))
            model.grams[0] = 0
    return model


def label_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Language of every text: rows (doc_id, lang_pred, score, certainty).

    ``score``, from 0 to 1, is the mean probability of that language over the
    letters; ``certainty`` is that of each word's own likeliest language, which a text
    in several languages can have as high as any. Null texts and those without a letter are ``und`` with score 0, and
    so is everything if the model knows no language. Repeated rows are labelled
    alike. Only ``doc_id`` and ``text`` are read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(batch: dict) -> dict:
        texts, languages, scores, certainties = batch["text"].to_pylist(), [], [], []
        for start, end in slices(texts):
            found, score, sure = shared.value.label(texts[start:end])
            languages += found
            scores += score
            certainties += sure
        return {"doc_id": batch["doc_id"], "lang_pred": languages, "score": scores, "certainty": certainties}

    columns = [F.col("doc_id").cast("long").alias("doc_id"), "text"]
    return map_batches(docs.select(*columns), label, "doc_id long, lang_pred string, score double, certainty double")
