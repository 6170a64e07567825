"""Bradley-Terry quality classifier: document scores learnt from preference pairs.

Every pair of a good and a bad labelled document says "the first is preferred". Under the
Bradley-Terry model the log-odds of that preference is the difference of the two documents' scores;
with scores linear in the features this is a logistic loss on feature differences. The cut between
keep and reject is the score quantile that matches the share of bad labels.

All labelled documents and all their pairs count. The features of the labelled rows are described once
and kept while fitting. Each step sums them by class and narrow ranges of the score, and two such sums
stand for all pairs between their rows. Scoring is one pass over all documents without a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftcast.llm.labelled import known_labels
from driftcast.llm.text_stats import SYMBOLS, duplicate_lines
from driftcast.llm.words import repeated_window_words, word_hashes, words

N_FEATURES = 14
RANGES_PER_UNIT = 32


def features(text: str | None) -> list[float]:
    """Shape of a whole text as shares and logarithms, so that length alone does not dominate."""
    tokens = words(text)
    n = len(tokens)
    if not n:
        return [0.0] * (N_FEATURES - 1) + [1.0]
    hashes = word_hashes(tokens)
    copies = np.unique(hashes, return_counts=True)[1]
    lines = text.count("\n") + 1
    raw = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=256)
    size = raw.sum()
    of = lambda chars: raw[list(chars.encode())].sum() / size
    return [
        math.log1p(n), size / n / 10, len(copies) / n, (copies.max() - 1) / n,
        of(SYMBOLS) * 10, of("!?") * 10, of(".,;") * 10, raw[65:91].sum() / size, raw[48:58].sum() / size,
        duplicate_lines(text) / lines, repeated_window_words(hashes, 5) / n, math.log1p(n / lines),
        (raw[33:48].sum() + raw[58:65].sum() + raw[91:97].sum() + raw[123:127].sum()) / n, 0.0,
    ]


@dataclass(frozen=True)
class Ranking:
    """Linear scores ``(x - mean) / scale . weights``, and the score at the cut."""
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability in [0, 1] that the document is preferred over one at the cut."""
        raw = ((x - self.mean) / self.scale) @ self.weights - self.cut
        return 1 / (1 + np.exp(-np.clip(raw, -500, 500)))


def _sums(rows: DataFrame, mean: np.ndarray, scale: np.ndarray, w: np.ndarray) -> list[np.ndarray]:
    """For the bad and the good rows, one matrix per range of the score: the sum of ``v v'`` over its rows,
    where ``v`` is 1 followed by the standardised features. It holds their number, sums and products.

    Ranges are 1/32 wide at the mean score and widen far from it, so their number stays small.
    """
    size = N_FEATURES + 1

    def of_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = {}
        for batch in batches:
            x = batch.column("x").flatten().to_numpy().reshape(-1, N_FEATURES)
            z = (x - mean) / scale
            v = np.hstack([np.ones((len(z), 1)), z])
            at = np.rint(RANGES_PER_UNIT * 8 * np.arcsinh(z @ w / 8)).astype(np.int64)
            group = 2 * at + batch.column("label").to_numpy()
            order = np.argsort(group, kind="stable")
            names, starts = np.unique(group[order], return_index=True)
            for name, part in zip(names.tolist(), np.split(v[order], starts[1:])):
                total[name] = total.get(name, 0) + part.T @ part
        yield pa.RecordBatch.from_pydict({
            "group": pa.array(list(total), pa.int64()),
            "m": pa.array([m.ravel() for m in total.values()], pa.list_(pa.float64()))})

    def together(parts: pa.Table) -> pa.Table:
        m = parts.column("m").combine_chunks().flatten().to_numpy().reshape(len(parts), -1).sum(0)
        return pa.table({"group": parts.column("group")[:1], "m": pa.array([m], pa.list_(pa.float64()))})

    schema = "group long, m array<double>"
    found = rows.mapInArrow(of_part, schema).groupBy("group").applyInArrow(together, schema).collect()
    found.sort(key=lambda r: r["group"])
    return [np.array([r["m"] for r in found if r["group"] % 2 == label], float).reshape(-1, size, size) for label in (0, 1)]


def _newton_step(bad: np.ndarray, good: np.ndarray, w: np.ndarray, penalty: float) -> np.ndarray:
    """Newton step on the mean logistic loss over all pairs of a good and a bad row."""
    n_bad, n_good, x_bad, x_good = bad[:, 0, 0], good[:, 0, 0], bad[:, 0, 1:], good[:, 0, 1:]
    ahead = (x_good @ w / n_good)[:, None] - (x_bad @ w / n_bad)[None, :]
    p = 1 / (1 + np.exp(np.clip(ahead, -500, 500)))
    q = p * (1 - p)
    pairs = n_good.sum() * n_bad.sum()
    gradient = ((p @ n_bad) @ x_good - (n_good @ p) @ x_bad) / pairs - penalty * w
    mixed = x_good.T @ q @ x_bad
    own = np.tensordot(q @ n_bad, good[:, 1:, 1:], 1) + np.tensordot(n_good @ q, bad[:, 1:, 1:], 1)
    return np.linalg.solve((own - mixed - mixed.T) / pairs + penalty * np.eye(len(w)), gradient)


def _cut_above(scores: DataFrame, rank: int) -> float:
    """Middle between the ``rank``-th smallest value of column ``s`` and the next one.

    Counts in 1,000 ranges find the range that holds the value, which is then divided again.
    """
    low, high = scores.agg(F.min("s"), F.max("s")).first()
    following = high
    while low < high:
        place = F.floor((F.col("s") - low) / (high - low) * 1000)
        ranges = (scores.where(F.col("s").between(low, high)).groupBy(place.alias("place"))
                  .agg(F.count("s").alias("n"), F.min("s").alias("low"), F.max("s").alias("high")).collect())
        ranges.sort(key=lambda r: r["place"])
        at = 0
        while rank > ranges[at]["n"]:
            rank -= ranges[at]["n"]
            at += 1
        if at + 1 < len(ranges):
            following = ranges[at + 1]["low"]
        low, high = ranges[at]["low"], ranges[at]["high"]
        if rank == ranges[at]["n"]:
            return (high + following) / 2
    return low


def fit_ranking(rows: DataFrame, penalty: float = 1e-2) -> Ranking:
    """Newton steps on the pairwise logistic loss over all ``rows`` (label, x).

    With one class only there are no pairs: all weights are 0 and every score falls on the side of
    the class that was seen.
    """
    w = np.zeros(N_FEATURES)
    bad, good = _sums(rows, w, w + 1, w)
    total = bad.sum(0) + good.sum(0)
    mean = np.round(total[0, 1:] / max(total[0, 0], 1), 12)
    variance = np.diag(total)[1:] / max(total[0, 0], 1) - mean ** 2
    scale = np.round(np.sqrt(np.where(variance > 1e-12, variance, 1)), 12)
    if not len(good) or not len(bad):
        return Ranking(mean, scale, w, 1.0 if len(bad) else -1.0)
    for _ in range(30):
        bad, good = _sums(rows, mean, scale, w)
        step = _newton_step(bad, good, w, penalty)
        w = w + step
        if np.abs(step).max() < 1e-3:  # smaller steps only follow rows that change their range
            break
    w = np.round(w, 9)  # sums differ in their last digits with the order of the rows
    terms = [(F.col("x")[i] - float(mean[i])) / float(scale[i]) * float(w[i]) for i in range(N_FEATURES)]
    return Ranking(mean, scale, w, _cut_above(rows.select(sum(terms).alias("s")), int(bad[:, 0, 0].sum())))


def _feature_array(batch: pd.Series) -> np.ndarray:
    return np.array([features(t) for t in batch], np.float64).reshape(len(batch), N_FEATURES)


def learn_quality(docs: DataFrame, labels: DataFrame, exclude=None, label_col: str = "quality") -> Ranking:
    """Fit the ranking on all labelled documents; ``exclude`` holds rows out.

    Texts are described where they are read, so that only their features are shuffled. Of documents that
    repeat an id, one counts.
    """
    @F.pandas_udf("array<double>")
    def described(batch: pd.Series) -> pd.Series:
        return pd.Series([features(t) for t in batch])

    known = known_labels(labels, label_col, exclude)
    texts = docs.select(F.col("doc_id").alias("id"), "text").where(F.col("id").isNotNull())
    if exclude is not None:
        texts = texts.where(~exclude(F.col("id")))
    rows = (texts.select("id", described("text").alias("x")).join(known, "id")
            .groupBy("id", "label").agg(F.min("x").alias("x")).select("label", "x").persist())
    try:
        return fit_ranking(rows)
    finally:
        rows.unpersist()


def quality_score(model: Ranking, text: Column) -> Column:
    """Score in [0, 1] of every whole text; a NULL or empty text is scored like any other."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(model.score(_feature_array(batch)))
    return score(text)
