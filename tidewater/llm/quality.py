"""Document quality as a Bradley-Terry ranking learned from all pairs of a better and a worse text."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.utf8 import Rolling, text_chunks, word_bounds

#: Bytes by class: the shares of these in a text are features.
CLASSES = {
    "upper": range(0x41, 0x5B), "digit": range(0x30, 0x3A), "stop": b".,;:?'\"()-",
    "mark": b"!", "sign": b"#$%&*+/<=>@[\\]^_`{|}~", "line": b"\n", "wide": range(0x80, 0x100)}
FEATURES = [*CLASSES, "word length", "word signs", "same word", "same pair", "words"]
#: Texts whose strengths differ by less than this are summed up together while a ranking is fitted.
LEVEL = 0.125


def features(column: pa.Array) -> np.ndarray:
    """One row for each text and one column for each of ``FEATURES``."""
    out = [np.zeros((0, len(FEATURES)))]
    tables = np.zeros((len(CLASSES), 256), bool)
    for table, members in zip(tables, CLASSES.values(), strict=True):
        table[list(members)] = True
    for _, data, offsets in text_chunks(column):
        size = np.maximum(np.diff(offsets), 1)
        starts, ends, bounds = word_bounds(data, offsets)
        words = np.maximum(np.diff(bounds), 1)

        def share(marks, at, of):
            return np.diff(np.concatenate([[0], np.cumsum(marks)])[at]) / of

        hashes = Rolling(data).runs(starts, ends)
        signed = tables[4][data[ends - 1]] | tables[3][data[ends - 1]]
        repeats = [np.append(np.zeros(min(gap, len(hashes)), bool), hashes[gap:] == hashes[:-gap])
                   for gap in (1, 2)]
        out.append(np.stack(
            [np.log(0.01 + share(table[data], offsets, size)) for table in tables]
            + [np.log(size / words), np.log(0.02 + share(signed, bounds, words)),
               *(np.log(0.02 + share(same, bounds, words)) for same in repeats), np.log(words)], axis=1))
    return np.concatenate(out)


@dataclass
class Ranking:
    """Weights of the standardised features, and the score at which texts begin to be good."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float

    def strength(self, x: np.ndarray) -> np.ndarray:
        return (x - self.mean) / self.scale @ self.weights


def vectors(rows: np.ndarray) -> pa.Array:
    """One list for each row of a matrix."""
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel())


def level_sums(texts: DataFrame, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums of ``z z'`` with ``z = (1, x)`` over the texts of each level of strength ``weights @ z``
    and label, and whether the label is good.

    Tasks add up their own texts first, so what is shuffled and returned grows with the number of
    levels, not of texts.
    """
    width = len(weights)

    def add(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            z = np.column_stack([np.ones(len(batch)), np.asarray(batch.column(1).flatten()).reshape(len(batch), width - 1)])
            levels = 2 * np.floor(z @ weights / LEVEL).astype(np.int64) + np.asarray(batch.column(0).cast(pa.int64()))
            for level in np.unique(levels):
                own = z[levels == level]
                sums[level] = sums.get(level, 0) + own.T @ own
        if sums:
            yield pa.RecordBatch.from_arrays([pa.array(list(sums)), vectors(np.stack(list(sums.values())).reshape(len(sums), -1))],
                                             ["level", "sums"])

    def merge(parts):
        total = np.asarray(parts.column(1).combine_chunks().flatten()).reshape(len(parts), -1).sum(axis=0)
        return pa.table({"level": parts.column(0)[:1], "sums": vectors(total[None])})

    schema = "level long, sums array<double>"
    rows = texts.mapInArrow(add, schema).groupBy("level").applyInArrow(merge, schema).toArrow().sort_by("level")
    return (np.array(rows.column("sums").to_pylist(), dtype=float).reshape(-1, width, width),
            np.array(rows.column("level").to_pylist(), dtype=np.int64) % 2 == 1)


def newton_step(sums: np.ndarray, good: np.ndarray, weights: np.ndarray, penalty: float) -> np.ndarray:
    """The change of ``weights`` that all pairs of a better and a worse text ask for.

    Pairs of the same two levels have nearly the same chance; how it changes within a level is
    made up for to first order.
    """
    n, x, xx = sums[:, 0, 0], sums[:, 0, 1:], sums[:, 1:, 1:]
    strength = x @ weights / n
    wrong = 1 / (1 + np.exp(np.clip(strength[good][:, None] - strength[~good], -500, 500)))
    bend = wrong * (1 - wrong)
    chance, weight = np.zeros(len(n)), np.zeros(len(n))
    chance[good], chance[~good] = wrong @ n[~good], -(n[good] @ wrong)
    weight[good], weight[~good] = bend @ n[~good], n[good] @ bend
    cross = x[good].T @ bend @ x[~good]
    pairs = n[good].sum() * n[~good].sum()
    slope = (chance @ x - weight @ (xx @ weights - x * strength[:, None])) / pairs - penalty * weights
    curve = (np.tensordot(weight, xx, 1) - cross - cross.T) / pairs + penalty * np.eye(len(weights))
    return np.linalg.solve(curve, slope)


def fit_ranking(texts: DataFrame, penalty: float = 1e-3) -> Ranking:
    """Fit ``P(a better than b) = 1 / (1 + exp(strength(b) - strength(a)))`` on all pairs of a better
    and a worse text, given as ``good boolean, x array<double>``.

    Each step reads all texts once.  The cut is the quantile of all strengths that leaves the
    labelled share of worse texts below it, off by at most a millionth of the texts.  Without both
    labels all weights are zero.
    """
    width = len(FEATURES)
    ranking = Ranking(np.zeros(width), np.ones(width), np.zeros(width), 0.0)
    sums, good = level_sums(texts, np.zeros(width + 1))
    if len(set(good)) < 2:
        return ranking
    total = sums.sum(axis=0)
    count, worse = total[0, 0], sums[~good][:, 0, 0].sum()
    # Sums differ in their last digits with the order of the rows; rounded, runs agree.
    ranking.mean = np.round(total[0, 1:] / count, 9)
    ranking.scale = np.round(np.sqrt(np.maximum(np.diag(total)[1:] / count - ranking.mean ** 2, 0)), 9) + 1e-6
    standard = np.diag(np.append(1, 1 / ranking.scale))
    standard[1:, 0] = -ranking.mean / ranking.scale
    for _ in range(30):
        step = newton_step(standard @ sums @ standard.T, good, ranking.weights, penalty)
        ranking.weights = np.round(ranking.weights + step, 9)
        if np.abs(step).max() < 1e-4:
            break
        sums, good = level_sums(texts, np.append(0, ranking.weights) @ standard)

    def strengths(batches):
        for batch in batches:
            x = np.asarray(batch.column(0).flatten()).reshape(len(batch), width)
            yield pa.RecordBatch.from_arrays([pa.array(ranking.strength(x))], ["strength"])

    # The strongest of as many texts as are worse, and the next.
    edges = [float((worse - 0.5) / count), float((worse + 0.5) / count)]
    below, above = texts.select("x").mapInArrow(strengths, "strength double") \
        .agg(F.percentile_approx("strength", edges, 1_000_000)).first()[0]
    ranking.cut = below + (above - below) * (1 - worse / count)
    return ranking


def learn_quality(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id",
                  text_column: str = "text", label_column: str = "quality") -> Ranking:
    """Learn from all labelled documents.  Rows without an id or a label are left out.

    Texts are measured where they are read; only their features are shuffled to the labels.
    """
    rated = labels.select(F.col(id_column).alias("rated_id"), (F.col(label_column) == 1).alias("good")).dropna()

    def measure(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), vectors(features(batch.column(1)))], ["id", "x"])

    schema = T.StructType([T.StructField("id", documents.schema[id_column].dataType),
                           T.StructField("x", T.ArrayType(T.DoubleType()))])
    texts = documents.select(id_column, text_column).mapInArrow(measure, schema) \
        .join(rated, F.col("id") == F.col("rated_id")).select("good", "x").persist()
    try:
        return fit_ranking(texts)
    finally:
        texts.unpersist()


def score_quality(documents: DataFrame, ranking: Ranking, text_column: str = "text",
                  threshold: float = 0.3) -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) and ``predicted`` (1 from ``threshold`` on, else 0).

    The whole text counts; a null text is scored like an empty one.  The ranking's cut is mapped to
    ``threshold``.  Columns of those names are replaced; all others pass through.
    """
    documents = documents.drop("score", "predicted")
    columns = documents.columns
    schema = T.StructType(documents.schema.fields + [
        T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())])
    shift = np.log(threshold / (1 - threshold))

    def score(batches):
        for batch in batches:
            strength = ranking.strength(features(batch.column(text_column))) - ranking.cut + shift
            chance = 1 / (1 + np.exp(-np.clip(strength, -500, 500)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(name) for name in columns]
                + [pa.array(chance), pa.array((chance >= threshold).astype(np.int32))],
                [*columns, "score", "predicted"])

    return documents.mapInArrow(score, schema)
