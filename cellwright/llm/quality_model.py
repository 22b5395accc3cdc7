"""Score text quality by a kernel ridge model over document statistics."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from cellwright.llm.tables import column, stored, whole_text

FEATURES, FOLDS, BINS = 128, 2, 400
ROWS_PER_SUM = 50_000
# Byte classes whose shares describe a text.
CLASSES = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n",
           b".,;:", b"!?", b"#*$%&|<>", b"()[]{}=_/\\+-", bytes(range(128, 256))]
MEMBERS = np.array([np.isin(np.arange(256), list(c)) for c in CLASSES], float)


def _statistics(text: str) -> np.ndarray:
    raw = text.encode("utf-8", "replace")
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    tokens, size = text.split(), max(1, len(raw))
    share = counts[counts > 0] / size
    return np.array([
        *(MEMBERS @ counts / size), np.log1p(len(raw)), np.log1p(len(tokens)),
        min(40.0, len(text) / max(1, len(tokens))), len(set(tokens)) / max(1, len(tokens)),
        sum(map(str.__eq__, tokens, tokens[1:])) / max(1, len(tokens)),
        -(share * np.log2(share)).sum(), len(zlib.compress(raw, 1)) / size if raw else 1.0])


@F.pandas_udf(ArrayType(DoubleType()))
def document_statistics(text: pd.Series) -> pd.Series:
    """Shares of character classes, lengths, repetition, entropy and compressibility."""
    return text.map(_statistics)


@dataclass(frozen=True)
class Kernel:
    """Random Fourier features of standardised statistics, for a Gaussian kernel of unit width per statistic."""

    mean: np.ndarray
    scale: np.ndarray
    seed: int = 5

    def __call__(self, statistics: pd.Series) -> np.ndarray:
        x = np.clip((np.stack(statistics.to_numpy()) - self.mean) / self.scale, -6, 6)
        rng = np.random.default_rng(self.seed)
        waves = rng.normal(size=(x.shape[1], FEATURES)) / np.sqrt(x.shape[1])
        phase = rng.uniform(0, 2 * np.pi, FEATURES)
        return np.hstack([np.cos(x @ waves + phase) * np.sqrt(2 / FEATURES), np.ones((len(x), 1))])


def isotonic(scores: np.ndarray, rates: np.ndarray, weights: np.ndarray) -> tuple[list, list]:
    """Pool adjacent violators: the (score, rate) steps of the best non-decreasing fit."""
    blocks: list[list[float]] = []
    for x, y, w in zip(scores, rates, weights):
        blocks.append([x, y, w])
        while len(blocks) > 1 and blocks[-2][1] >= blocks[-1][1]:
            (a, b, u), (c, d, v) = blocks[-2:]
            blocks[-2:] = [[(a * u + c * v) / (u + v), (b * u + d * v) / (u + v), u + v]]
    return [b[0] for b in blocks], [b[1] for b in blocks]


def score_quality(docs: DataFrame, labels: DataFrame, ridge: float = 1e-3, key: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """Score every document from 0 to 1: the chance that its label is 1.

    ``labels`` has the key and ``label`` (0 or 1; null rows are ignored). Returns
    the key and ``score`` for each row of ``docs``. Null text is scored as empty,
    repeated rows score alike, and without any labelled document every score is 0.5.

    Each task sums its normal equations, per fold, so the driver solves a system
    whose size does not depend on the data. Calibration uses scores of rows that
    the fold's weights have not seen, binned by score.
    """
    facts = stored(docs.select(column(key).alias("key"),
                               document_statistics(whole_text(column(text))).alias("stats")), "statistics")
    known = stored(facts.join(labels.select(column(key).alias("key"), F.col("label").cast("double"))
                              .where("label is not null"), "key")
                   .withColumn("fold", F.pmod(F.xxhash64("key"), F.lit(FOLDS)).cast("int")), "labelled")
    width = len(CLASSES) + 7
    moments = known.agg(F.count("*"), *[f(F.col("stats")[i]) for f in (F.avg, F.stddev_pop)
                                        for i in range(width)]).first()
    if not moments[0]:
        return facts.select(F.col("key").alias(key), F.lit(0.5).alias("score"))
    spread = np.array(moments[1 + width:])
    kernel = Kernel(np.array(moments[1:1 + width]), np.where(spread > 1e-9, spread, 1.0))

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((FOLDS, FEATURES + 1, FEATURES + 2))
        for batch in batches:
            z = kernel(batch["stats"])
            both = np.hstack([z, batch["label"].to_numpy()[:, None]])
            for fold in range(FOLDS):
                mine = (batch["fold"] == fold).to_numpy()
                total[fold] += z[mine].T @ both[mine]
        for fold in range(FOLDS):
            yield pd.DataFrame({"fold": fold, "line": range(FEATURES + 1), "sums": list(total[fold])})

    parts = known.repartition(max(1, moments[0] // ROWS_PER_SUM)).mapInPandas(
        sums, "fold int, line int, sums array<double>")
    merged = parts.groupBy("fold", "line").agg(
        F.array(*[F.sum(F.col("sums")[i]) for i in range(FEATURES + 2)]).alias("sums")).collect()
    equations = np.zeros((FOLDS, FEATURES + 1, FEATURES + 2))
    for fold, line, values in merged:
        equations[fold, line] = values

    def solve(system: np.ndarray) -> np.ndarray:
        gram, right = system[:, :-1], system[:, -1]
        return np.linalg.solve(gram + ridge * max(1.0, gram[-1, -1]) / FEATURES * np.eye(len(gram)), right)

    unseen = np.stack([solve(equations.sum(0) - equations[fold]) for fold in range(FOLDS)])
    weights = solve(equations.sum(0))

    @F.pandas_udf(DoubleType())
    def raw_unseen(stats: pd.Series, fold: pd.Series) -> pd.Series:
        return pd.Series((kernel(stats) * unseen[fold.to_numpy()]).sum(1))

    binned = (known.select("label", raw_unseen("stats", "fold").alias("raw"))
              .groupBy(F.round(F.least(F.greatest("raw", F.lit(-0.5)), F.lit(1.5)) * (BINS // 2)).alias("bin"))
              .agg(F.avg("raw"), F.avg("label"), F.count("*")).sort("bin").collect())
    steps, rates = isotonic(*np.array([row[1:] for row in binned]).T)

    @F.pandas_udf(DoubleType())
    def calibrated(stats: pd.Series) -> pd.Series:
        return pd.Series(np.clip(np.interp(kernel(stats) @ weights, steps, rates), 0, 1))

    return facts.select(F.col("key").alias(key), calibrated("stats").alias("score"))
