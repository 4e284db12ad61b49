"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.functions import arrow_udf

UNKNOWN = "und"
#: Code points handled at once.
_CHUNK = 1 << 19


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of hashed n-grams (rows) per language (columns)."""

    languages: list[str]
    weights: np.ndarray
    prior: np.ndarray
    sizes: tuple[int, ...]


def _grams(texts: pa.Array, sizes: tuple[int, ...], buckets: int):
    """Yield ``first row, starts, features``: hashed n-grams of a few rows at a time.

    ``starts`` are the rows' first positions in the features of each n-gram size.
    Rows are parted by blanks, so no n-gram reaches into the text of the next row.
    """
    gap = " " * max(sizes)
    shift = np.uint32(32 - int(buckets - 1).bit_length())

    def grams(rows: list[str]):
        codes = np.frombuffer(gap.join([*rows, ""]).encode("utf-32-le", "replace"), np.uint32)
        starts = np.cumsum([0, *(len(r) + len(gap) for r in rows[:-1])])
        value = np.zeros(len(codes), np.uint32)
        features = []
        for k in range(max(sizes)):
            value = value[: len(codes) - k] * np.uint32(0x01000193) + codes[k:]
            if k + 1 in sizes:
                mixed = (value ^ (value >> np.uint32(15)) ^ np.uint32(k)) * np.uint32(0x9E3779B1)
                features.append(mixed >> shift)
        return starts, features

    rows, size, first = [], 0, 0
    for text in texts:
        text = (text.as_py() or "").lower()
        rows.append(text)
        size += len(text)
        if size >= _CHUNK:
            yield first, *grams(rows)
            rows, size, first = [], 0, first + len(rows)
    if rows:
        yield first, *grams(rows)


def train(docs: DataFrame, sizes: tuple[int, ...] = (1, 2, 3), buckets: int = 1 << 16, max_languages: int = 1000) -> LanguageModel:
    """Learn from the ``text`` and ``lang`` of all rows of ``docs``; rows with a null in either are skipped.

    N-grams are counted inside the tasks and summed by Spark.  The driver gets at most
    ``buckets`` counts per language; more than ``max_languages`` labels are an error.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        rows: dict[str, int] = {}
        for batch in batches:
            texts, langs = batch.column("text"), batch.column("lang")
            for lang in langs.unique().to_pylist():
                own = texts.filter(pa.compute.equal(langs, lang))
                rows[lang] = rows.get(lang, 0) + len(own)
                into = totals.setdefault(lang, np.zeros(buckets, np.int64))
                for _, _, features in _grams(own, sizes, buckets):
                    for f in features:
                        into += np.bincount(f, minlength=buckets)
        for lang, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([lang] * (len(used) + 1), pa.string()),
                "feature": np.append(used, -1),
                "n": np.append(total[used], rows[lang]),
            })

    known = docs.select("text", "lang").where("text is not null and lang is not null")
    counts = known.mapInArrow(count, "lang string, feature long, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n"))
    counts = counts.checkpoint()
    languages = [r[0] for r in counts.where("feature = -1").select("lang").orderBy("lang").limit(max_languages + 1).collect()]
    if len(languages) > max_languages:
        raise ValueError(f"more than {max_languages} different values of lang")
    weights, prior = np.ones((buckets, len(languages))), np.zeros(len(languages))
    column = {lang: k for k, lang in enumerate(languages)}
    for lang, feature, n in counts.collect():
        if feature < 0:
            prior[column[lang]] = n
        else:
            weights[feature, column[lang]] += n
    weights = np.log(weights / weights.sum(axis=0)) if languages else weights
    prior = np.log(prior / prior.sum()) if languages else prior
    return LanguageModel(languages, weights.astype(np.float32), prior, tuple(sizes))


def predict(docs: DataFrame, model: LanguageModel):
    """A column for ``docs.text``: struct of ``lang_pred`` and ``score`` (0 to 1, the posterior).

    Texts that are null or without a letter, and all texts when nothing was learned, are
    ``und`` with score 0.  Ties go to the first language in alphabetical order.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("lang_pred string, score double")
    def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = shared.value
        for texts in batches:
            if not len(texts) or not own.languages:
                yield pa.StructArray.from_arrays([pa.array([UNKNOWN] * len(texts), pa.string()), pa.array(np.zeros(len(texts)))], ["lang_pred", "score"])
                continue
            logs = np.zeros((len(texts), len(own.languages)))
            for first, starts, features in _grams(texts, own.sizes, len(own.weights)):
                for f in features:
                    logs[first : first + len(starts)] += np.add.reduceat(own.weights[f], starts, axis=0, dtype=np.float64)
            logs += own.prior
            best = logs.argmax(axis=1)
            score = 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)
            yield pa.StructArray.from_arrays([pa.array(own.languages).take(pa.array(best)), pa.array(score)], ["lang_pred", "score"])

    found = classify("text")
    nothing = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    return F.when(F.col("text").rlike(r"\p{L}"), found).otherwise(nothing)


def keep_identified(docs: DataFrame, model: LanguageModel, min_score: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text is in a learned language, with their own columns.

    Rows without a letter go, and those whose best language has a posterior below
    ``min_score``.  When nothing was learned, only rows without a letter go.
    """
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(predict(docs, model)["score"] >= min_score)
