"""Toxicity scores from two Kneser-Ney language models, one per class, with shared backoff counts.

The models spell words: a word's probability is the product of the probabilities of its letters,
each given the letters before it. An insult that was never seen in this form (another ending, a new
compound) therefore still scores through its stem, which whole-word counts would miss.

* Contexts of four and three letters have counts per class, from a bounded sample of labelled
  documents. The longest order counts words as often as they occur; the next one counts each distinct
  word once (how many words continue a context, not how often).
* Contexts of two letters are shared by both classes and counted over *all* documents. Rare
  expressions fall back to these, so they speak for neither class.
* A text's evidence is the difference of its toxic and ordinary log-likelihoods per word, over the words
  that speak clearly for the toxic class. Ordinary words are neutral: they lengthen a text, but do not
  outweigh an insult. In small samples strange words score as high as weak insults, so the difference at
  which a word is clear is chosen among ``CLEAR``.
* A logistic curve over the logarithm of the evidence turns it into a probability, so that insults known from
  hundreds of texts do not hide those known from a few. Curve and choice are fitted on texts scored by models
  that did not see them.

The class tables hold letter groups of the bounded sample, so they are small enough to broadcast.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftcast.llm.labelled import labelled_sample
from driftcast.llm.words import slices, window_hashes
from driftcast.session import reliable_checkpoint

SAMPLE_PER_CLASS = 2_000
DISCOUNT = 0.75
CLEAR = (2.0, 3.0, 4.0, 5.0, 6.0)
FAINT = 0.05
FOLDS = 4
LONG, MIDDLE, SHARED = 5, 4, 3
CACHED_WORDS = 500_000
SLOTS = 1 << 20
_LETTERS = re.compile(r"[^\W\d_]+")


def letter_words(text: str | None) -> list[str]:
    """Lower-cased runs of letters of a whole text; none for NULL or ''."""
    return _LETTERS.findall(text.lower()) if text else []


def slot(h: np.ndarray) -> np.ndarray:
    """The slot in which a letter group of the shared order is counted."""
    return h % np.uint64(SLOTS)


def spell(vocabulary: list[str], orders: tuple[int, ...] = (SHARED, MIDDLE, LONG)) -> tuple[dict, np.ndarray]:
    """Hashes of the letter groups that end at each letter (and word end), and the index of the word
    each belongs to. Under ``n`` are the groups of ``n`` letters, under ``1 - n`` what precedes their
    last letter. Groups that begin before the word's first letter are filled up with a mark."""
    pad = LONG - 1
    joined = "".join("\0" * pad + w + "\1" for w in vocabulary)
    codes = np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32).astype(np.uint64) + np.uint64(7)
    size = np.fromiter(map(len, vocabulary), np.int64, len(vocabulary)) + 1 + pad
    word = np.repeat(np.arange(len(vocabulary)), size)
    inside = np.arange(len(codes)) - np.repeat(np.cumsum(size) - size, size) >= pad
    at = np.flatnonzero(inside)
    groups = {n: window_hashes(codes, n)[at - (n - 1)] for n in orders}
    return groups | {1 - n: window_hashes(codes, n - 1)[at - (n - 1)] for n in orders}, word[at]


@dataclass(frozen=True)
class Table:
    """Values of sorted keys, one column per class; keys that are absent have the value 0."""
    keys: np.ndarray
    values: np.ndarray

    @staticmethod
    def summed(keys: np.ndarray, values: np.ndarray) -> Table:
        found, where = np.unique(keys, return_inverse=True)
        return Table(found, np.stack([np.bincount(where, v, minlength=len(found)) for v in values.T], 1))

    def get(self, wanted: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.zeros((len(wanted), self.values.shape[1]))
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return self.values[at] * (self.keys[at] == wanted)[:, None]


@dataclass(frozen=True)
class Order:
    """Counts of letter groups; per context their totals, then how many letters follow it, by class."""
    groups: Table
    contexts: Table

    @staticmethod
    def counted(groups: np.ndarray, before: np.ndarray, weight: np.ndarray) -> Order:
        table = Table.summed(groups, weight)
        first = np.unique(groups, return_index=True)[1]
        return Order(table, Table.summed(before[first], np.hstack([table.values, table.values > 0])))

    def smoothed(self, groups: np.ndarray, before: np.ndarray, lower: np.ndarray) -> np.ndarray:
        """Discounted share of the group in its context, plus the freed mass times ``lower``."""
        total, kinds = np.hsplit(self.contexts.get(before), 2)
        safe = np.maximum(total, 1)
        p = np.maximum(self.groups.get(groups) - DISCOUNT, 0) / safe
        return p + np.where(total > 0, DISCOUNT * kinds / safe, 1.0) * lower


@dataclass(frozen=True)
class Evidence:
    """Both classes' models over one shared backoff table."""
    long: Order
    middle: Order
    shared: Order

    def of(self, vocabulary: list[str]) -> np.ndarray:
        """Log-likelihood ratio, toxic over ordinary, of each word."""
        if not vocabulary:
            return np.zeros(0)
        h, word = spell(vocabulary)
        p = self.shared.smoothed(slot(h[SHARED]), slot(h[1 - SHARED]), np.full((len(word), 1), 1e-3))
        p = self.middle.smoothed(h[MIDDLE], h[1 - MIDDLE], p)
        p = np.log(self.long.smoothed(h[LONG], h[1 - LONG], p))
        return np.bincount(word, p[:, 0] - p[:, 1], minlength=len(vocabulary))


def clear_part(ratio: np.ndarray, clear: float) -> np.ndarray:
    """What each word adds to the evidence: its ratio if above ``clear``, else nothing."""
    return np.where(ratio > clear, ratio, 0.0)


def train_evidence(texts: list[list[str]], toxic: np.ndarray, shared: Order) -> Evidence:
    """Count the letter groups of both classes in ``texts``."""
    by_class = [Counter(), Counter()]
    for words, label in zip(texts, toxic):
        by_class[0 if label else 1].update(words)
    vocabulary = list(by_class[0] | by_class[1])
    counts = np.array([[c[w] for c in by_class] for w in vocabulary], float).reshape(len(vocabulary), 2)
    h, word = spell(vocabulary)
    return Evidence(Order.counted(h[LONG], h[1 - LONG], counts[word]),
                    Order.counted(h[MIDDLE], h[1 - MIDDLE], (counts[word] > 0) * 1.0), shared)


@dataclass(frozen=True)
class ToxicityModel:
    """The classes' evidence (None if only one class is known), what of it counts, the curve to a probability,
    and the share of toxic labels, which is the score of a text without words."""
    evidence: Evidence | None
    clear: float
    slope: float
    offset: float
    share: float

    def scores(self, texts: Iterable[str | None], known: dict[str, float]) -> list[float]:
        """Score of every text; ``known`` keeps what words already met add."""
        docs = [letter_words(t) for t in texts]
        new = list({w for d in docs for w in d if w not in known})
        ratio = self.evidence.of(new) if self.evidence else np.zeros(len(new))
        known.update(zip(new, clear_part(ratio, self.clear).tolist()))
        mean = np.array([sum(map(known.get, d)) / len(d) if d else 0.0 for d in docs])
        if len(known) > CACHED_WORDS:
            known.clear()
        curve = 1 / (1 + np.exp(-np.clip(self.slope * np.log(FAINT + mean) + self.offset, -500, 500)))
        return [p if d else self.share for p, d in zip(curve.tolist(), docs)]


def fit_curve(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float, float]:
    """Loss, slope and offset of a weighted logistic regression with one input (slightly regularised)."""
    middle, spread = x.mean(), x.std() + 1e-12
    a = np.stack([(x - middle) / spread, np.ones(len(x))], 1)
    w, ridge = np.zeros(2), np.array([1e-2, 1e-4])
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -500, 500)))
        step = np.linalg.solve((a * (weight * p * (1 - p))[:, None]).T @ a + np.diag(ridge),
                               a.T @ (weight * (y - p)) - ridge * w)
        w = w + np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    loss = np.average(np.logaddexp(0, np.where(y > 0, -1, 1) * (a @ w)), weights=weight)
    return float(loss), float(w[0] / spread), float(w[1] - w[0] * middle / spread)


def fit_model(texts: list[list[str]], toxic: np.ndarray, weight: np.ndarray, shared: Order) -> ToxicityModel:
    """Fit choice and curve on folds scored by models of the other folds, then train on all. With labels of one
    class only there is nothing to compare, and every text gets that class."""
    if len(set(toxic.tolist())) < 2:
        known = float(len(toxic) > 0 and toxic[0] == 1)
        return ToxicityModel(None, CLEAR[0], 0.0, 2 * known - 1, known)
    fold = np.zeros(len(texts), int)
    for label in (0, 1):
        rows = np.flatnonzero(toxic == label)
        fold[rows] = np.arange(len(rows)) % FOLDS
    ratios = [np.zeros(1)] * len(texts)
    for k in range(FOLDS):
        mine = np.flatnonzero(fold != k)
        evidence = train_evidence([texts[i] for i in mine], toxic[mine], shared)
        rest = [i for i in np.flatnonzero(fold == k) if texts[i]]
        vocabulary = list({w for i in rest for w in texts[i]})
        ratio = dict(zip(vocabulary, evidence.of(vocabulary).tolist()))
        for i in rest:
            ratios[i] = np.fromiter(map(ratio.get, texts[i]), float, len(texts[i]))
    every, size = np.concatenate(ratios), np.array(list(map(len, ratios)))
    first, fits = np.cumsum(size) - size, []
    for clear in CLEAR:
        x = np.log(FAINT + np.add.reduceat(clear_part(every, clear), first) / size)
        fits.append((*fit_curve(x, toxic.astype(float), weight), clear))
    _, slope, offset, clear = min(fits)
    return ToxicityModel(train_evidence(texts, toxic, shared), clear, slope, offset,
                         float(np.average(toxic, weights=weight)))


def shared_counts(docs: DataFrame, text_col: str = "text") -> Order:
    """Letter groups of the shared order over all documents: how many different words hold each.

    The words are made distinct over the whole table first, so the counts do not depend on how it is
    partitioned. Groups and contexts are counted in ``SLOTS`` slots each, so that what reaches the driver is
    bounded for any script, and no count is left out; in alphabets hardly two groups share a slot.
    """
    def distinct_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[str] = set()
        for part in (p for batch in batches for p in slices(batch["text"])):
            new = {w for t in part for w in letter_words(t)} - seen
            seen = seen | new if len(seen) < CACHED_WORDS else new
            yield pd.DataFrame({"word": list(new)})

    def slots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            h, _ = spell(batch["word"].tolist(), (SHARED,))
            pairs, n = np.unique(np.stack([slot(h[SHARED]), slot(h[1 - SHARED])], 1), axis=0, return_counts=True)
            yield pd.DataFrame({"g": pairs[:, 0].astype(np.int64), "b": pairs[:, 1].astype(np.int64), "n": n})

    words = docs.select(F.col(text_col).alias("text")).mapInPandas(distinct_words, "word string").distinct()
    counts = reliable_checkpoint(words.mapInPandas(slots, "g long, b long, n long").groupBy("g", "b").agg(F.sum("n").alias("n")))
    groups = counts.groupBy("g").agg(F.sum("n").alias("n")).toArrow().sort_by("g")
    contexts = counts.groupBy("b").agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).toArrow().sort_by("b")
    table = lambda rows, key, values: Table(rows[key].to_numpy().astype(np.uint64),
                                            np.stack([rows[v].to_numpy().astype(float) for v in values], 1))
    return Order(table(groups, "g", ["n"]), table(contexts, "b", ["n", "kinds"]))


def learn_toxicity(docs: DataFrame, labels: DataFrame, exclude=None, label_col: str = "toxic") -> ToxicityModel:
    """Fit on a bounded sample of labelled documents and the letter groups of all documents."""
    rows = labelled_sample(docs, labels, label_col, SAMPLE_PER_CLASS, exclude).toLocalIterator()
    texts, label, weight, same = [], [], [], {}
    for r in rows:
        texts.append([same.setdefault(w, w) for w in letter_words(r["text"])])
        label.append(r["label"])
        weight.append(r["weight"])
    return fit_model(texts, np.array(label, int), np.array(weight, float), shared_counts(docs))


def toxicity_score(spark: SparkSession, model: ToxicityModel, text: Column) -> Column:
    """Score in [0, 1] of every whole text. A NULL text or one without letters gets the share
    of toxic labels as its score."""
    shipped = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[str, float] = {}
        for batch in batches:
            scores = [x for part in slices(batch) for x in shipped.value.scores(part, known)]
            yield pd.Series(scores, dtype="float64")
    return score(text)
