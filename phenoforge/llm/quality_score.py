"""A quality score for documents, learned from labelled examples.

Each text becomes a few statistics of its characters, words and lines. Random Fourier features
approximate a Gaussian kernel over them, ridge regression fits the labels from sums that every
partition contributes, and an isotonic curve turns the raw result into a probability.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phenoforge.llm.tables import map_texts, staged, with_computed

FEATURES = 256
RIDGE = 1e-3  # times the number of examples
BINS = 400
SEED = 7
CLASSES = {
    "lower": range(97, 123), "upper": range(65, 91), "digit": range(48, 58), "space": [32, 9], "line": [10, 13],
    "stop": b".", "comma": b",;:", "mark": b"!?", "symbol": b"#*$%&|<>", "sign": b"{}[]()=+_/\\@^~`", "quote": b"\"'-",
    "wide": range(128, 256), "control": [*range(9), 11, 12, *range(14, 32), 127],
}
OF_BYTE = np.zeros((256, len(CLASSES)))
for _k, _bytes in enumerate(CLASSES.values()):
    OF_BYTE[list(_bytes), _k] = 1
STATISTICS = len(CLASSES) + 9


def statistics(text: str | None) -> list[float]:
    """Shares of character classes, and measures of words, lines and repetition. All finite."""
    raw = (text or "").encode("utf-8", "replace")
    n = max(1, len(raw))
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    n_words, n_lines = max(1, len(words)), max(1, len(lines))
    kinds = len(set(words))
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    counts = np.bincount(np.frombuffer(raw, dtype=np.uint8), minlength=256)
    chances = counts[counts > 0] / n
    return [
        *np.sqrt(counts @ OF_BYTE / n).tolist(),
        float(np.log1p(len(words))),
        float(np.log1p(lengths.mean())) if len(words) else 0.0,
        float(np.log1p(lengths.std())) if len(words) else 0.0,
        float(np.log1p(lengths.max(initial=0))),
        kinds / n_words,
        float(np.log1p(n_words) - np.log1p(kinds)),
        len(set(lines)) / n_lines,
        float(np.log1p(n_words / n_lines)),
        float(-(chances * np.log(chances)).sum()),
    ]


def staged_statistics(documents: DataFrame) -> DataFrame:
    """``doc_id, stats`` of every text, written once: learning and scoring both read them."""

    def rows_of(rows: Iterable[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            yield doc_id, statistics(text)

    return staged(map_texts(documents, rows_of, "doc_id long, stats array<double>"), "document-statistics")


class QualityModel:
    """Scaling, random features, ridge weights and the isotonic curve. Its size is fixed."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray) -> None:
        random = np.random.default_rng(SEED)
        self.mean, self.spread = mean, np.where(spread > 1e-9, spread, 1.0)
        self.directions = random.normal(size=(len(mean), FEATURES)) / np.sqrt(len(mean))
        self.phases = random.uniform(0, 2 * np.pi, FEATURES)
        self.weights = np.zeros(FEATURES + 1)
        self.knots, self.levels = np.array([0.0]), np.array([0.5])

    def features(self, stats: np.ndarray) -> np.ndarray:
        scaled = np.clip((stats - self.mean) / self.spread, -6, 6)
        waves = np.cos(scaled @ self.directions + self.phases) * np.sqrt(2 / FEATURES)
        return np.hstack([waves, np.ones((len(stats), 1))])

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(stats), self.knots, self.levels)


def stacked(column: pd.Series) -> np.ndarray:
    return np.array(column.tolist(), dtype=float).reshape(-1, STATISTICS)


def isotonic(sums: list[tuple[float, float, float]]) -> tuple[np.ndarray, np.ndarray]:
    """Pool adjacent violators over bins of ``(count, labels, raw scores)`` in ascending score."""
    # Half a label of each kind keeps the ends off 0 and 1. Added before pooling, it cannot upset the order.
    total = sum(count for count, _, _ in sums)
    pools: list[list[float]] = []
    for count, labels, raw in sums:
        share = count / total
        pools.append([count + share, labels + share / 2, raw * (count + share) / count])
        while len(pools) > 1 and pools[-2][1] / pools[-2][0] >= pools[-1][1] / pools[-1][0]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    return np.array([raw / n for n, _, raw in pools]), np.array([labels / n for n, labels, _ in pools])


def fit_quality(examples: DataFrame) -> QualityModel:
    """Learn from ``doc_id, stats, label`` (0 or 1). A fifth of the examples only shapes the curve.

    The driver gets sums whose size does not depend on the number of examples. Without
    examples every score is 0.5.
    """
    examples = examples.where("label in (0, 1) and stats is not null").withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(5)))
    fit, curve = examples.where("part > 0"), examples.where("part = 0")
    sums = [f(F.col("stats")[k]) for k in range(STATISTICS) for f in (F.mean, F.stddev_pop)]
    moments = np.array([0.0 if v is None else v for v in fit.agg(*sums).first()])
    model = QualityModel(moments[0::2], moments[1::2])

    def equations(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((FEATURES + 2, FEATURES + 2))
        for frame in frames:
            rows = np.hstack([model.features(stacked(frame["stats"])), frame[["label"]].to_numpy(dtype=float)])
            total += rows.T @ rows
        yield pd.DataFrame({"row": range(len(total)), "sums": list(total)})

    parts = fit.select("stats", "label").mapInPandas(equations, "row int, sums array<double>")
    added = parts.groupBy("row").agg(F.array(*(F.sum(F.col("sums")[k]) for k in range(FEATURES + 2))).alias("sums"))
    rows = {r["row"]: r["sums"] for r in added.collect()}
    total = np.array([rows[k] for k in range(FEATURES + 2)]) if rows else np.zeros((FEATURES + 2, FEATURES + 2))
    n = total[-2, -2]
    if not n:
        return model
    model.weights = np.linalg.solve(total[:-1, :-1] + RIDGE * n / FEATURES * np.eye(FEATURES + 1), total[:-1, -1])

    def bins(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            raw = np.clip(model.raw(stacked(frame["stats"])), -0.5, 1.5)
            yield pd.DataFrame({"bin": ((raw + 0.5) / 2 * BINS).astype(int), "raw": raw, "label": frame["label"].astype(float)})

    binned = curve.select("stats", "label").mapInPandas(bins, "bin int, raw double, label double").groupBy("bin")
    pools = binned.agg(F.count("*"), F.sum("label"), F.sum("raw")).orderBy("bin").collect()
    if pools:
        model.knots, model.levels = isotonic([tuple(map(float, r[1:])) for r in pools])
    return model


def score_quality(stats: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, score`` between 0 and 1, higher for better text. Empty and null texts score too."""
    def scores(batch: pa.RecordBatch) -> list[np.ndarray]:
        return [model.score(batch.column("stats").flatten().to_numpy().reshape(-1, STATISTICS))]

    return with_computed(stats.select("doc_id", "stats"), scores, "score double").drop("stats")
