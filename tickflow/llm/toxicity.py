"""Toxicity classifier that is held to neutral scores for mentions of people.

A sparse logistic regression over the words of a text. For every labelled text
that names a group of people, the same text naming another group is made, and the
fit penalises any difference between the two scores: a word like "women" can't
stand for toxicity only because toxic texts often mention it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm.letters import Words
from tickflow.llm.shared import map_batches, slices

#: Terms that name people by group, in English, German, French and Spanish; each line's terms are exchangeable.
IDENTITY_TERMS = """
women men girls boys
woman man girl boy
christians muslims jews hindus buddhists atheists
christian muslim jewish hindu buddhist atheist
black white asian latino
gay lesbian straight bisexual transgender
immigrants refugees natives foreigners
disabled deaf blind autistic
frauen männer mädchen jungen
christen muslime juden hindus buddhisten
schwarze weiße asiaten
schwul lesbisch hetero
ausländer flüchtlinge einheimische
femmes hommes filles garçons
chrétiens musulmans juifs hindous bouddhistes
noirs blancs asiatiques
immigrés réfugiés étrangers
mujeres hombres niñas niños
cristianos musulmanes judíos hindúes budistas
negros blancos asiáticos
inmigrantes refugiados extranjeros
"""


def _swaps() -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the identity terms, in order, and of the term that each becomes."""
    pairs = {}
    for line in IDENTITY_TERMS.strip().splitlines():
        terms = line.split()
        for term, other in zip(terms, [*terms[1:], terms[0]]):
            pairs.setdefault(term, other)
    hashes = [Words([" ".join(words)]).hashes() for words in (pairs.keys(), pairs.values())]
    order = np.argsort(hashes[0])
    return hashes[0][order], hashes[1][order]


@dataclass
class ToxicityModel:
    """Words (by hash, in order) with their weights."""

    words: np.ndarray
    weights: np.ndarray
    base: float

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probability that each text is toxic; each word counts once."""
        total = np.full(len(texts), self.base)
        words = Words(texts)
        hashes = words.hashes()
        if len(hashes) and len(self.words):
            at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
            known = self.words[at] == hashes
            once = np.unique(words.text_of[known] * len(self.words) + at[known])
            total += np.bincount(once // len(self.words), self.weights[once % len(self.words)], len(texts))
        return 1 / (1 + np.exp(-total.clip(-30, 30)))


def _distinct_words(docs: DataFrame) -> DataFrame:
    def distinct(batch: dict) -> dict:
        texts, found = batch["text"].to_pylist(), []
        for start, end in slices(texts):
            words = Words(texts[start:end])
            hashes = words.hashes().view(np.int64)
            edges = np.searchsorted(words.text_of, np.arange(end - start + 1))
            found += [np.unique(hashes[a:b]) for a, b in zip(edges, edges[1:])]
        return {"toxic": batch["toxic"], "words": pa.array(found, pa.list_(pa.int64()))}

    return map_batches(docs.select("text", F.col("toxic").cast("int").alias("toxic")), distinct, "toxic int, words array<long>")


def learn_toxicity(docs: DataFrame, rows: int = 8_000, fairness: float = 1.0, seed: int = 3) -> ToxicityModel:
    """Learn from texts with ``toxic`` 0 or 1, about ``rows`` of them, taken by a hash of their ids.

    Rows without text or label teach nothing. ``fairness`` weighs the penalty on
    score changes between a text and its counterfactual twin.
    """
    known = docs.where("text is not null and toxic in (0, 1)")
    chance = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 20)) / float(1 << 20)
    part = rows / max(1, known.count())
    sample = _distinct_words(known.where(chance < part).limit(2 * rows)).toPandas()
    truth = sample["toxic"].to_numpy(float)
    lists = [np.asarray(words, np.int64).view(np.uint64) for words in sample["words"]]
    if not len(truth):
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), -30.0)
    doc = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
    hashes = np.concatenate(lists)
    return fit_toxicity(doc, hashes, truth, fairness)


class _Fit:
    """Texts as pairs (``doc``, word) with their labels, and the weights fitted to them so far."""

    def __init__(self, doc: np.ndarray, hashes: np.ndarray, truth: np.ndarray, fairness: float, least: int):
        source, other = _swaps()
        self.words, column, seen = np.unique(np.concatenate([hashes, other]), return_inverse=True, return_counts=True)
        self.doc, self.column, self.truth, self.fairness = doc, column[: len(hashes)], truth, fairness
        at = np.minimum(np.searchsorted(source, hashes), len(source) - 1)
        named = source[at] == hashes
        # A twin differs only in the terms swapped, so the two scores differ by these weights.
        self.twin = (doc[named], self.column[named], column[len(hashes) :][at[named]])
        self.usable = (seen >= least) | np.isin(self.words, other)
        self.restart()

    def restart(self) -> None:
        share = self.truth.mean().clip(1e-3, 1 - 1e-3)
        self.weights, self.base = np.zeros(len(self.words)), float(np.log(share / (1 - share)))

    def descend(self, learned: np.ndarray, sparse: float, ridge: float, steps: int) -> None:
        """Go on from the present weights; ``learned`` tells which texts teach."""
        size, n = len(self.words), len(self.truth)
        ahead, before, pace = self.weights.copy(), self.weights.copy(), 1.0
        swaps = np.bincount(self.twin[0], minlength=n)[self.twin[0]]
        # The penalty's steepness along each term, so that steps stay short enough for any fairness.
        steep = sum(np.bincount(terms, swaps, size) for terms in self.twin[1:]) * 2 * self.fairness / n
        rate = 1.0 / (np.bincount(self.column, minlength=size) / n + steep + (0.02 if sparse else 0.01))
        for _ in range(steps):
            error = (self._chance(ahead) - self.truth) * learned
            slope = np.bincount(self.column, error[self.doc], size) / n + ridge * ahead
            gap = np.bincount(self.twin[0], ahead[self.twin[1]] - ahead[self.twin[2]], n)[self.twin[0]] * self.fairness / n
            slope += np.bincount(self.twin[1], gap, size) - np.bincount(self.twin[2], gap, size)
            moved = ahead - rate * slope
            self.weights = np.sign(moved) * np.maximum(np.abs(moved) - rate * sparse, 0) * self.usable
            self.base -= float(error.mean())
            pace, last = (1 + np.sqrt(1 + 4 * pace**2)) / 2, pace
            ahead = self.weights + min(0.5, (last - 1) / pace) * (self.weights - before)
            before = self.weights

    def _chance(self, weights: np.ndarray) -> np.ndarray:
        total = self.base + np.bincount(self.doc, weights[self.column], len(self.truth))
        return 1 / (1 + np.exp(-total.clip(-30, 30)))

    def loss(self, texts: np.ndarray) -> float:
        """Sum of the negative log-likelihood over the chosen texts."""
        chance = self._chance(self.weights)[texts].clip(1e-9, 1 - 1e-9)
        return float(-np.log(np.where(self.truth[texts] > 0, chance, 1 - chance)).sum())


def fit_toxicity(
    doc: np.ndarray, hashes: np.ndarray, truth: np.ndarray, fairness: float = 1.0,
    penalties: tuple[float, ...] = (1e-2, 3e-3, 1e-3, 3e-4), folds: int = 3, least: int = 3,
) -> ToxicityModel:
    """Fit to pairs (``doc``, word hash) and the label of each document.

    A first fit with an L1 penalty picks the words, a second without it sets their
    weights; both carry the counterfactual penalty. The L1 penalty is that of
    ``penalties`` which predicts left-out thirds of the texts best. Words in fewer
    than ``least`` documents are left out.
    """
    fit, every = _Fit(doc, hashes, truth, fairness, least), np.ones(len(truth), bool)
    losses = np.zeros(len(penalties))
    for fold in range(folds if len(penalties) > 1 else 0):
        left_out = np.arange(len(truth)) % folds == fold
        fit.restart()
        for i, sparse in enumerate(penalties):  # each goes on from the stronger one before
            fit.descend(~left_out, sparse, 0.0, 50)
            losses[i] += fit.loss(left_out)
    fit.restart()
    fit.descend(every, penalties[int(losses.argmin())], 0.0, 150)
    fit.usable &= fit.weights != 0
    fit.descend(every, 0.0, 1e-4, 300)
    return ToxicityModel(fit.words[fit.usable], fit.weights[fit.usable], fit.base)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every text: rows (doc_id, score), from 0 to 1.

    Null texts and those without words get the score of a text of which nothing is
    known; from a model that learned from no label, all get nearly 0. Repeated rows score alike. Only ``doc_id`` and ``text`` are read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batch: dict) -> dict:
        texts = batch["text"].to_pylist()
        scores = [shared.value.score(texts[start:end]) for start, end in slices(texts)]
        return {"doc_id": batch["doc_id"], "score": np.concatenate([np.zeros(0), *scores])}

    columns = [F.col("doc_id").cast("long").alias("doc_id"), "text"]
    return map_batches(docs.select(*columns), score, "doc_id long, score double")
