"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.utf8 import Made, mix, text_chunks

LENGTHS = (1, 2, 3)
FEATURE_BITS = 16
UNKNOWN = "und"


TABLES = Made()


def _letters() -> np.ndarray:
    """The lower-case letter for each code point, and a space for what isn't a letter."""
    if "letters" in TABLES:
        return TABLES["letters"]
    letters = np.full(0x110000, 0x20, np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            lower = char.lower()
            letters[code] = ord(lower) if len(lower) == 1 else code
    TABLES["letters"] = letters
    return letters


def _grams(data: np.ndarray, offsets: np.ndarray):
    """Hashed n-grams and the row of each, for every length; and which rows have a letter."""
    characters = (data & 0xC0) != 0x80
    bounds = np.concatenate([[0], np.cumsum(characters)])[offsets]
    text = _letters()[np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)]
    solid = np.concatenate([[0], np.cumsum(text != 0x20)])
    grams, edges = [], []
    for length in LENGTHS:
        count = max(0, len(text) - length + 1)
        code = np.zeros(count, np.uint64)
        for at in range(length):
            code = (code << np.uint64(21)) | text[at:at + count]
        # Grams with a letter in them that end within their row.
        good = solid[length:length + count] > solid[:count]
        stop = np.maximum(bounds[1:] - length + 1, bounds[:-1])
        over = np.zeros(len(text) + 1, np.int32)
        np.add.at(over, stop, 1)
        np.add.at(over, bounds[1:], -1)
        good &= np.cumsum(over[:count]) == 0
        at = np.flatnonzero(good)
        grams.append((mix(code[at] + np.uint64(length << 1)) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64))
        edges.append(np.searchsorted(at, bounds))
    return grams, edges, solid[bounds[1:]] > solid[bounds[:-1]]


@dataclass
class LanguageModel:
    """``weights[k]`` has language ``k``'s log-probability of each feature; ``prior[k]`` its share's."""

    languages: list[str]
    weights: np.ndarray
    prior: np.ndarray


def learn_languages(documents: DataFrame, text_column: str = "text", language_column: str = "lang",
                    smoothing: float = 0.5) -> LanguageModel:
    """Count the n-grams of all rows that name a language, and turn them into log-probabilities.

    Tasks add up the counts of their rows before the shuffle.  The model has 2^16 numbers for each
    distinct language, so it doesn't grow with the corpus.  A table without languages gives a model
    that knows none.
    """

    def count(batches):
        sums: dict[str, np.ndarray] = {}
        rows: dict[str, int] = {}
        for batch in batches:
            names = batch.column(1).dictionary_encode()
            codes = np.asarray(names.indices)
            names = names.dictionary.to_pylist()
            for first, data, offsets in text_chunks(batch.column(0)):
                grams, edges, _ = _grams(data, offsets)
                own = codes[first:first + len(offsets) - 1]
                for k in np.unique(own):
                    total = sums.setdefault(names[k], np.zeros(1 << FEATURE_BITS, np.int64))
                    rows[names[k]] = rows.get(names[k], 0) + int((own == k).sum())
                    for gram, edge in zip(grams, edges, strict=True):
                        total += np.bincount(gram[np.repeat(own, np.diff(edge)) == k], minlength=len(total))
        for name, total in sums.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * (len(at) + 1), pa.string()), pa.array(np.append(at, -1)),
                 pa.array(np.append(total[at], rows[name]))], ["language", "feature", "n"])

    counts = documents.select(text_column, language_column).where(F.col(language_column).isNotNull()) \
        .mapInArrow(count, "language string, feature long, n long") \
        .groupBy("language", "feature").agg(F.sum("n").alias("n")).toArrow()
    names = counts.column("language").combine_chunks().dictionary_encode() if len(counts) else None
    languages = sorted(names.dictionary.to_pylist()) if len(counts) else []
    table = np.full((len(languages), 1 << FEATURE_BITS), smoothing)
    prior = np.ones(len(languages))
    if languages:
        place = np.array([languages.index(name) for name in names.dictionary.to_pylist()])
        language = place[np.asarray(names.indices)]
        feature, n = np.asarray(counts.column("feature")), np.asarray(counts.column("n"))
        whole = feature < 0
        prior[language[whole]] = n[whole]
        table[language[~whole], feature[~whole]] += n[~whole]
    return LanguageModel(languages, np.log(table / table.sum(axis=1, keepdims=True)),
                         np.log(prior / prior.sum()) if languages else prior)


def predict_language(documents: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (the probability of that language, 0 to 1).

    Whole texts are scored.  A text that is null or has no letter, or any text under a model that
    knows no language, gets ``und`` and 0.  Of equally likely languages the first by name wins.
    Columns of those names are replaced; all others pass through.
    """
    documents = documents.drop("lang_pred", "score")
    columns = documents.columns
    schema = T.StructType(documents.schema.fields + [
        T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    known = documents.sparkSession.sparkContext.broadcast((model.languages, model.weights, model.prior))

    def score(batches):
        languages, weights, prior = known.value
        names = np.array([*languages, UNKNOWN], dtype=object)
        for batch in batches:
            best, sure = [np.zeros(0, np.int64)], [np.zeros(0)]
            for _, data, offsets in text_chunks(batch.column(text_column)):
                grams, edges, lettered = _grams(data, offsets)
                lettered &= len(prior) > 0
                total = np.repeat(prior[:, None], len(offsets) - 1, axis=1)
                for gram, edge in zip(grams, edges, strict=True):
                    filled = np.flatnonzero(np.diff(edge))
                    if len(filled):
                        for k in range(len(prior)):
                            total[k, filled] += np.add.reduceat(weights[k][gram], edge[filled])
                if len(prior):
                    top = total.argmax(axis=0)
                    chance = 1 / np.exp(total - total.max(axis=0)).sum(axis=0)
                else:
                    top, chance = np.zeros(len(lettered), np.int64), np.zeros(len(lettered))
                best.append(np.where(lettered, top, len(prior)))
                sure.append(np.where(lettered, chance, 0.0))
            yield pa.RecordBatch.from_arrays(
                [batch.column(name) for name in columns]
                + [pa.array(names[np.concatenate(best)], pa.string()), pa.array(np.concatenate(sure))],
                [*columns, "lang_pred", "score"])

    return documents.mapInArrow(score, schema)


def fold(id_column: str, folds: int) -> Column:
    """A stable fold of each id: the CRC-32 of its decimal digits modulo ``folds``."""
    return F.crc32(F.encode(F.col(id_column).cast("string"), "UTF-8")) % folds
