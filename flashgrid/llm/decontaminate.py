"""Benchmark passages in training text, found by spaced seeds.

A seed hashes the words at fixed places of a window and ignores the others, so a passage
is found although some words were replaced.  Each shared hash is then checked word by
word along the passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.functions import arrow_udf

from flashgrid.llm.words import PUNCTUATION, slices, word_hashes


@dataclass(frozen=True)
class Seeds:
    """Window masks (1: the word counts) and what makes an overlap a leak."""

    masks: tuple[str, ...] = ("110110110", "101101101", "011011011", "111000111")
    #: Equal words that the overlap needs.
    min_words: int = 10
    #: How much a replaced word counts against equal ones.
    penalty: int = 2
    #: Shorter items are ordinary phrases, so they count only where they are the whole text.
    shortest: int = 5
    #: Benchmark text handled in one pass over the documents, in bytes.
    pass_bytes: int = 64 << 20


@dataclass(frozen=True)
class _Index:
    ids: list
    words: np.ndarray
    bounds: np.ndarray
    hashes: list[np.ndarray]
    places: list[np.ndarray]
    seen: np.ndarray
    #: By number of words: the sorted hashes of items below ``min_words``, and their places.
    short: dict[int, tuple[np.ndarray, np.ndarray]]


def _seeded(words: np.ndarray, mask: str) -> np.ndarray:
    """The seed's hash for each window of a word sequence."""
    count = max(0, len(words) - len(mask) + 1)
    value = np.zeros(count, np.uint64)
    for k, used in enumerate(mask):
        if used == "1":
            value *= np.uint64(0x9E3779B97F4A7C15)
            value += words[k : k + count]
    return value ^ (value >> np.uint64(29))


_SEEN_BITS = 22


def _index(items: list, seeds: Seeds) -> _Index:
    words, bounds = word_hashes(pa.array([i["text"] for i in items], pa.string()), PUNCTUATION)
    hashes, places, seen = [], [], np.zeros(1 << _SEEN_BITS, bool)
    for mask in seeds.masks:
        value = _seeded(words, mask)
        place = np.arange(len(value))
        row = np.searchsorted(bounds, place, "right") - 1
        inside = place + len(mask) <= bounds[row + 1]  # the window doesn't reach into the next item
        value, place = value[inside], place[inside]
        order = np.argsort(value, kind="stable")
        hashes.append(value[order])
        places.append(place[order])
        seen[value >> np.uint64(64 - _SEEN_BITS)] = True
    sizes, short = np.diff(bounds), {}
    for length in range(1, seeds.min_words):
        own = np.flatnonzero(sizes == length)
        if len(own):
            value = _runs(words, length)[bounds[own]]
            order = np.argsort(value, kind="stable")
            short[length] = value[order], own[order]
    return _Index([i["item_id"] for i in items], words, bounds, hashes, places, seen, short)


def _leaks(words: np.ndarray, bounds: np.ndarray, index: _Index, seeds: Seeds) -> dict[int, list]:
    """Row -> ``item_id, first word, end word, equal words`` of each passage in it."""
    hits = []
    for mask, hashes, places in zip(seeds.masks, index.hashes, index.places):
        value = _seeded(words, mask)
        at = np.flatnonzero(index.seen[value >> np.uint64(64 - _SEEN_BITS)])
        low, high = np.searchsorted(hashes, value[at]), np.searchsorted(hashes, value[at], "right")
        at, low, count = at[high > low], low[high > low], (high - low)[high > low]
        nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        place = places[np.repeat(low, count) + nth]
        at = np.repeat(at, count)
        row = np.searchsorted(bounds, at, "right") - 1
        inside = at + len(mask) <= bounds[row + 1]
        item = np.searchsorted(index.bounds, place, "right") - 1
        hits.append(np.stack([row, item, at - place])[:, inside])
    found: dict[int, list] = {}
    for row, item, shift in np.unique(np.concatenate(hits, axis=1), axis=1).T.tolist():
        first = max(index.bounds[item], bounds[row] - shift)
        end = min(index.bounds[item + 1], bounds[row + 1] - shift)
        equal = index.words[first:end] == words[first + shift : end + shift]
        begin = int(first + shift - bounds[row])
        for start, stop, same in _stretches(equal, seeds):
            found.setdefault(row, []).append((index.ids[item], begin + start, begin + stop, same))
    for row, item, begin in _short_items(words, bounds, index, seeds):
        length = int(index.bounds[item + 1] - index.bounds[item])
        found.setdefault(row, []).append((index.ids[item], begin, begin + length, length))
    return found


def _stretches(equal: np.ndarray, seeds: Seeds) -> Iterator[tuple[int, int, int]]:
    """``start, stop, equal words`` of each stretch with enough equal words and few replaced ones.

    The stretch with the best balance of both comes first, then those on either side of it.
    """
    left = [(0, len(equal))]
    while left:
        a, b = left.pop()
        if b - a < seeds.min_words:
            continue
        balance = np.concatenate([[0], np.cumsum(np.where(equal[a:b], 1, -seeds.penalty))])
        stop = int((balance - np.minimum.accumulate(balance)).argmax())
        start = int(balance[: stop + 1].argmin())
        same = int(equal[a + start : a + stop].sum())
        if same >= seeds.min_words:
            yield a + start, a + stop, same
        if stop > start:
            left += [(a, a + start), (a + stop, b)]


def _runs(words: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` words."""
    return _seeded(words, "1" * length)


def _short_items(words: np.ndarray, bounds: np.ndarray, index: _Index, seeds: Seeds) -> Iterator[tuple[int, int, int]]:
    """``row, item, first word`` of each item that is too short for seeds and stands there word by word."""
    for length, (hashes, items) in index.short.items():
        value = _runs(words, length)
        low = np.searchsorted(hashes, value)
        count = np.searchsorted(hashes, value, "right") - low
        at = np.flatnonzero(count)
        row = np.searchsorted(bounds, at, "right") - 1
        inside = at + length <= bounds[row + 1]
        if length < seeds.shortest:
            inside &= np.diff(bounds)[row] == length
        for row, place in zip(row[inside].tolist(), at[inside].tolist()):
            for item in items[low[place] : low[place] + count[place]].tolist():
                yield row, item, int(place - bounds[row])


_LEAKS = pa.list_(pa.struct([("item_id", pa.int64()), ("first_word", pa.int64()), ("end_word", pa.int64()), ("equal_words", pa.int64())]))


def leak_columns(benchmark: DataFrame, seeds: Seeds = Seeds()) -> list[Column]:
    """Columns for a table with ``text``, one for each part of the benchmark.

    Each lists ``item_id, first_word, end_word, equal_words`` for the passages of its part
    in the row's text, in words parted by ASCII punctuation and blanks and without regard
    to the case of A-Z.  Null and empty texts hold none, and benchmark items shorter than
    a seed's window are never found.  The benchmark is split into parts of about
    ``pass_bytes`` (one, unless it is huge), each held by every worker.
    """
    spark = benchmark.sparkSession
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null")
    size = items.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    parts = size // seeds.pass_bytes + 1
    out = []
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        out.append(_leak_column(spark.sparkContext.broadcast(_index(own.collect(), seeds)), seeds))
    return out


def _leak_column(index: Broadcast, seeds: Seeds) -> Column:
    fields = ("item_id", "first_word", "end_word", "equal_words")

    @arrow_udf(f"array<struct<{', '.join(f'{f}: long' for f in fields)}>>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([(f, pa.int64()) for f in fields]))
        for texts in batches:
            rows = []
            for part in slices(texts):
                found = _leaks(*word_hashes(part, PUNCTUATION), index.value, seeds)
                rows += [[dict(zip(fields, x)) for x in found.get(k, ())] for k in range(len(part))]
            yield pa.array(rows, kind)

    return find("text")


def contaminated(docs: DataFrame, benchmark: DataFrame, seeds: Seeds = Seeds()) -> DataFrame:
    """``doc_id, item_id, first_word, end_word, equal_words``: a row for each passage found."""
    columns = leak_columns(benchmark, seeds)
    found = [docs.select("doc_id", F.explode(c).alias("leak")).select("doc_id", "leak.*") for c in columns]
    return reduce(DataFrame.union, found)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, seeds: Seeds = Seeds()) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage, with their own columns."""
    for leaks in leak_columns(benchmark, seeds):
        docs = docs.where(F.size(leaks) == 0)
    return docs
