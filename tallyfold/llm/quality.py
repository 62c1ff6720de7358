"""A quality classifier: a generalised additive model with pairwise interactions.

Each text is described by a few shares and averages. Boosting goes round the
features in turn and fits a tree of at most four leaves to each, so the model
is one lookup table per feature; then tables of feature pairs are fitted to
what is left. A score is the sum of looked-up values through a logistic curve,
computed for whole batches.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.llm.base import read, slices

#: Labelled rows that the model is fitted on at most, those with the least hash of their id.
FIT_ROWS = 20_000
#: Bins of a feature, and of each side of a pair.
BINS, PAIR_BINS = 32, 8
ROUNDS, PAIR_ROUNDS, PAIRS, RATE = 150, 60, 6, 0.15
THRESHOLD = 0.3

FEATURES = ["upper", "digit", "sign", "stop", "blank", "word_length", "log_words", "distinct_words", "signed_words", "line_words", "repeated_lines", "short_lines", "top_word"]

_KIND = np.zeros(256, np.int64)  # other bytes, upper case, digits, signs, full stops and commas, white space
_KIND[65:91], _KIND[48:58] = 1, 2
_KIND[[b for b in range(33, 127) if not chr(b).isalnum()]] = 3
_KIND[[44, 46]], _KIND[[9, 10, 13, 32]] = 4, 5


def describe(text: str | None) -> list[float]:
    """The FEATURES of one text; all are 0 for null and empty texts."""
    data = (text or "").encode("utf-8", "surrogatepass")
    if not data.strip():
        return [0.0] * len(FEATURES)
    kinds = np.bincount(_KIND, weights=np.bincount(np.frombuffer(data, np.uint8), minlength=256), minlength=6) / len(data)
    found = data.split()
    n, counts = len(found), Counter(found)
    lines = [x for x in data.split(b"\n") if x.strip()]
    signed = sum(c for w, c in counts.items() if w[-1] in b"#$%&*|!~^@=<>_")
    short = sum(len(x) < 20 for x in lines)
    return [*kinds[1:6], len(data) / n, np.log(n), len(counts) / n, signed / n, n / len(lines), 1 - len(set(lines)) / len(lines), short / len(lines), max(counts.values()) / n]


def _leaves(g: np.ndarray, h: np.ndarray, depth: int = 2) -> np.ndarray:
    """Newton steps of a tree over ordered bins, given their gradients and curvatures."""
    total_g, total_h = g.sum(), h.sum()
    if depth and len(g) > 1:
        left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
        gain = left_g**2 / (left_h + 1) + (total_g - left_g) ** 2 / (total_h - left_h + 1)
        k = int(np.argmax(gain)) + 1
        if gain[k - 1] > total_g**2 / (total_h + 1) + 1e-9:
            return np.concatenate([_leaves(g[:k], h[:k], depth - 1), _leaves(g[k:], h[k:], depth - 1)])
    return np.full(len(g), total_g / (total_h + 1))


def _pair_leaves(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    """Newton steps of a tree that cuts the first feature once and the second in each half."""
    rows_g, rows_h = np.cumsum(g.sum(1))[:-1], np.cumsum(h.sum(1))[:-1]
    gain = rows_g**2 / (rows_h + 1) + (g.sum() - rows_g) ** 2 / (h.sum() - rows_h + 1)
    k = int(np.argmax(gain)) + 1
    halves = [np.tile(_leaves(g[s].sum(0), h[s].sum(0), 1), (n, 1)) for s, n in ((slice(None, k), k), (slice(k, None), len(g) - k))]
    return np.concatenate(halves)


@dataclass
class AdditiveModel:
    """Cut points and lookup tables; without training rows every score is 0.5."""

    base: float = 0.0
    cuts: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, x: np.ndarray) -> list[np.ndarray]:
        return [np.searchsorted(c, x[:, k], side="right") for k, c in enumerate(self.cuts)]

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of features."""
        bins, total = self.bins(x), np.full(len(x), self.base)
        for table, b in zip(self.tables, bins, strict=True):
            total += table[b]
        for (i, j), table in self.pairs.items():
            total += table[bins[i] * PAIR_BINS // BINS, bins[j] * PAIR_BINS // BINS]
        return 1 / (1 + np.exp(-total))

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray) -> AdditiveModel:
        if len(y) == 0:
            return cls()
        share = np.clip(y.mean(), 0.01, 0.99)
        cuts = [np.unique(np.quantile(x[:, k], np.linspace(0, 1, BINS + 1)[1:-1])) for k in range(x.shape[1])]
        model = cls(float(np.log(share / (1 - share))), cuts, [np.zeros(BINS) for _ in cuts])
        bins, total = model.bins(x), np.full(len(y), model.base)

        def slopes() -> tuple[np.ndarray, np.ndarray]:
            p = 1 / (1 + np.exp(-total))
            return y - p, p * (1 - p)

        for _ in range(ROUNDS):
            for k, b in enumerate(bins):
                g, h = slopes()
                step = RATE * _leaves(np.bincount(b, g, BINS), np.bincount(b, h, BINS))
                model.tables[k] += step
                total += step[b]
        coarse, square = [b * PAIR_BINS // BINS for b in bins], (PAIR_BINS, PAIR_BINS)

        def sums(i: int, j: int) -> tuple[np.ndarray, np.ndarray]:
            cell = coarse[i] * PAIR_BINS + coarse[j]
            return tuple(np.bincount(cell, w, PAIR_BINS**2).reshape(square) for w in slopes())

        gains = {(i, j): (lambda g, h: (g**2 / (h + 1)).sum())(*sums(i, j)) for i in range(len(bins)) for j in range(i)}
        for pair in sorted(gains, key=gains.get, reverse=True)[:PAIRS]:
            model.pairs[pair] = np.zeros(square)
        for _ in range(PAIR_ROUNDS):
            for (i, j), table in model.pairs.items():
                step = RATE * _pair_leaves(*sums(i, j))
                table += step
                total += step[coarse[i], coarse[j]]
        return model


def held_out() -> Column:
    """Rows that are never learned from: those whose id, as text, has a CRC-32 divisible by 5."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame) -> AdditiveModel:
    """Fit the model to ``labels.quality`` of at most FIT_ROWS documents outside the held-out fold."""
    known = labels.where("quality in (0, 1) and doc_id is not null").where(~held_out()).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIT_ROWS)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            x = [describe(t) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["quality"], pa.array(x, pa.list_(pa.float64()))], ["quality", "x"])

    rows = docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(known), "doc_id").select(F.col("quality").cast("int"), "text")
    found = rows.mapInArrow(features, "quality int, x array<double>").toPandas()
    order = np.lexsort(np.array(found["x"].tolist()).T) if len(found) else []  # the same model however rows arrive
    x, y = np.array(found["x"].tolist(), float).reshape(-1, len(FEATURES)), found["quality"].to_numpy(float)
    return AdditiveModel.fit(x[order], y[order]) if len(found) else AdditiveModel()


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add ``score``, the probability that a text is of good quality; an older column of that name is replaced.

    Null and empty texts get the score of a text without words.
    """
    docs = docs.drop("score").withColumn("score", F.lit(0.0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            x = np.array([describe(t) for t in batch["text"].to_pylist()])
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(model.score(x))], batch.schema.names)

    return docs.mapInArrow(run, docs.schema)


def scored_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality scores of all documents by a model learned outside the held-out fold."""
    docs = read(spark, sf_dir, "documents").select("doc_id", "text")
    scored = score_quality(docs, fit_quality(docs, read(spark, sf_dir, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
