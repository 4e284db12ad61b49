"""An interpolated modified Kneser-Ney model of runs of words, for scoring text.

Spark counts words first and numbers them, frequent ones low; then it counts runs of these
numbers.  Tasks store both in files that the scoring workers map into memory.  Words have
hashes of 64 bits; runs are told apart by their words' numbers, so they never collide.

A run's scored word follows its context.  All runs whose contexts end in one word share a
bucket, as a tree that is read from that word backwards.  Only very frequent words are split
over several buckets, by the scored word: what is known of a context is summed over them.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.functions import arrow_udf

from flashgrid.llm.words import mix, slices, word_hashes
from flashgrid.session import checkpoint_root, local_path

_END = np.uint64(0x13198A2E03707344)
#: The numbers before a text's first word, and of words that training never saw.
_START, _UNKNOWN = 0, (1 << 32) - 1
#: Tokens counted in a task before it passes its counts on.
_COUNTED = 3_000_000
#: Text for each bucket of runs, and for each of words, in bytes.
_TEXT_PER_BUCKET, _TEXT_PER_WORDS = 1 << 24, 1 << 28
#: A word's runs are split when they would fill so many buckets.
_CROWDED = 4
#: Ranges with more values are searched one by one.
_WIDE = 2048
#: Text scored at once, in bytes.
_SCORED = 1 << 23


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words and of each text's end, and where texts start."""
    words, bounds = word_hashes(texts)
    return np.insert(words, bounds[1:], _END), bounds[:-1] + np.arange(len(texts))


def _runs(numbers: np.ndarray, starts: np.ndarray, order: int) -> np.ndarray:
    """A column for each token: the words before it, the nearest first, and the token itself."""
    place = np.arange(len(numbers)) - np.repeat(starts, np.diff(np.append(starts, len(numbers))))
    before = [np.where(place < k, np.uint32(_START), np.roll(numbers, k)) for k in range(1, order)]
    return np.stack([*before, numbers])


def _summed(runs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct columns in order, and the sum of each one's counts."""
    if not len(counts):
        return runs, counts
    number = np.zeros(len(counts), np.uint64)
    for words in runs:
        keys = number << np.uint64(32) | words
        by = np.argsort(keys)
        keys = keys[by]
        fresh = np.append(True, keys[1:] != keys[:-1])
        number[by] = np.cumsum(fresh) - 1
    first = np.flatnonzero(fresh)
    return runs[:, by[first]], np.add.reduceat(counts[by].astype(np.int64), first)


def _packed(array: np.ndarray) -> bytes:
    """An array in few bytes: its lowest bytes first, then the next ones, compressed."""
    size = array.dtype.itemsize
    planes = np.ascontiguousarray(array).view(np.uint8).reshape(-1, size).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)
    return np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


_SCHEMA = "bucket int, keys binary, counts binary, stats array<long>"


def _rows(buckets: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """A row for each bucket, with its columns of keys and their counts."""
    by = np.argsort(buckets, kind="stable")
    used, first = np.unique(buckets[by], return_index=True)
    parts = np.split(by, first[1:]) if len(used) else []
    return pa.RecordBatch.from_pydict({
        "bucket": pa.array(used, pa.int32()), "keys": pa.array([_packed(keys[:, p].ravel()) for p in parts], pa.binary()),
        "counts": pa.array([_packed(counts[p].astype(np.uint32)) for p in parts], pa.binary()), "stats": pa.nulls(len(used), pa.list_(pa.int64())),
    })


def _stats(kind: int, counts: np.ndarray) -> pa.RecordBatch:
    """A row with how many counts are 1, 2, 3 and 4, how many there are, and their sum."""
    stats = [kind, *(int((counts == k).sum()) for k in (1, 2, 3, 4)), len(counts), int(counts.sum())]
    return pa.RecordBatch.from_pydict({
        "bucket": pa.array([-1], pa.int32()), "keys": pa.nulls(1, pa.binary()), "counts": pa.nulls(1, pa.binary()),
        "stats": pa.array([stats], pa.list_(pa.int64())),
    })


def _merged(table: pa.Table, kind: type, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys of a bucket's rows, and their counts."""
    keys = [_unpacked(k, kind).reshape(rows, -1) for k in table.column("keys").to_pylist()]
    return np.concatenate(keys, axis=1), np.concatenate([_unpacked(c, np.uint32) for c in table.column("counts").to_pylist()])


def _save(path: str, name: str, array: np.ndarray) -> None:
    """Write an array so that a repeated or lost task never leaves half a file."""
    os.makedirs(path, exist_ok=True)
    own = f"{path}/.{name}-{uuid.uuid4().hex}.npy"
    np.save(own, array)
    os.replace(own, f"{path}/{name}.npy")


def _save_small(path: str, name: str, values: np.ndarray) -> None:
    """Write rows of numbers as bytes, and apart from them the few rows whose first number, the largest, needs more."""
    large = np.flatnonzero(values[:, 0] >= 255)
    _save(path, name, np.minimum(values, 255).astype(np.uint8))
    _save(path, f"{name}-places", large)
    _save(path, f"{name}-large", values[large])


def _save_tree(path: str, bucket: int, runs: np.ndarray, counts: np.ndarray) -> None:
    """Write distinct sorted runs: the last words of their contexts, and what follows each context."""
    name, changed = f"{len(runs)}-{{}}-{bucket}".format, np.zeros(len(counts), bool)
    changed[0] = True
    for words in runs[:-2]:
        changed[1:] |= words[1:] != words[:-1]
    parents = np.flatnonzero(changed)
    changed[1:] |= runs[-2][1:] != runs[-2][:-1]
    first = np.flatnonzero(changed)
    _save(path, name("parents"), np.append(np.searchsorted(first, parents), len(first)).astype(np.uint32))
    _save(path, name("words"), runs[-2][first])
    _save(path, name("first"), np.append(first, len(counts)).astype(np.uint32))
    _save(path, name("next"), runs[-1])
    _save_small(path, name("counts"), counts[:, None])
    _save_small(path, name("contexts"), np.stack([np.add.reduceat(x.astype(np.int64), first) for x in (counts, counts == 1, counts == 2)], axis=1))


def _within(values: np.ndarray, low: np.ndarray, high: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each wanted value is between its bounds, where values are sorted; -1 if it isn't there."""
    low, high, out = low.astype(np.int64), high.astype(np.int64), np.full(len(wanted), -1)
    wide = np.flatnonzero(high - low > _WIDE)
    if len(wide):
        # Few ranges are wide, but most words are looked for in them: each takes one search.
        wide = wide[np.argsort(low[wide], kind="stable")]
        cuts = np.flatnonzero(np.append(True, low[wide[1:]] != low[wide[:-1]]))
        for own in np.split(wide, cuts[1:]):
            a, b = low[own[0]], high[own[0]]
            at = np.minimum(a + np.searchsorted(values[a:b], wanted[own]), b - 1)
            out[own] = np.where(values[at] == wanted[own], at, -1)
    left = np.flatnonzero((low < high) & (high - low <= _WIDE))
    low, high, wanted = low[left], high[left], wanted[left]
    while len(left):
        middle = (low + high) >> 1
        found = values[middle]
        hit, less = found == wanted, found < wanted
        out[left[hit]] = middle[hit]
        low, high = np.where(less, middle + 1, low), np.where(less, high, middle)
        on = np.flatnonzero(~hit & (low < high))
        left, low, high, wanted = left[on], low[on], high[on], wanted[on]
    return out


def _discounts(counts: list[int]) -> list[float]:
    """What is taken from counts of 0, 1, 2 and more, from how many counts are 1, 2, 3 and 4."""
    one, two, three, four = counts
    if not one or not two:
        return [0.0, 0.5, 0.5, 0.5]
    share = one / (one + 2 * two)
    found = [1 - 2 * share * two / one, 2 - 3 * share * three / two, 3 - 4 * share * four / three if three else 1.5]
    return [0.0, *(min(max(d, 0.1), k + 0.9) for k, d in enumerate(found))]


@dataclass(frozen=True)
class NgramModel:
    """A stored model: its folder, longest run of words, numbers of buckets, and totals."""

    path: str
    order: int
    #: Buckets of runs and of words.
    buckets: int
    word_buckets: int
    #: All training tokens, how many differ, and the number of texts.
    tokens: int
    distinct: int
    texts: int
    #: For runs of 1, 2 and more words, what is taken from their counts.
    discounts: tuple[tuple[float, ...], ...] = ()
    #: Distinct pairs, and how many words follow 1, 2, or more different words.
    pairs: int = 0
    followers: tuple[int, ...] = ()

    @cached_property
    def _files(self) -> dict[str, np.ndarray]:
        return {name[:-4]: np.asarray(np.load(f"{self.path}/{name}", mmap_mode="r")) for name in os.listdir(self.path) if name[0] != "."}

    def _small(self, name: str, at: np.ndarray) -> np.ndarray:
        """Rows of numbers that ``_save_small`` wrote."""
        out = self._files[name][at].astype(np.int64)
        large = np.flatnonzero(out[:, 0] == 255)
        if len(large):
            out[large] = self._files[f"{name}-large"][np.searchsorted(self._files[f"{name}-places"], at[large])]
        return out

    def words(self, hashes: np.ndarray, follows: bool = False) -> np.ndarray:
        """Of each word its number, its count and, if asked for, how many different words it follows."""
        out = np.zeros((2 + follows, len(hashes)), np.int64)
        out[0] = _UNKNOWN
        buckets = hashes % np.uint64(self.word_buckets)
        for k in range(self.word_buckets):
            if f"word-{k}" in self._files:
                known, own = self._files[f"word-{k}"], np.flatnonzero(buckets == k)
                at = np.minimum(np.searchsorted(known, hashes[own]), len(known) - 1)
                hit = known[at] == hashes[own]
                own, rank = own[hit], self._files[f"word-rank-{k}"][at[hit]]
                out[0, own] = 1 + rank.astype(np.int64) * self.word_buckets + k
                out[1, own] = self._files[f"word-counts-{k}"][rank]
                if follows:
                    out[2, own] = self._files[f"word-follows-{k}"][rank]
        return out

    def parts(self, runs: np.ndarray, counts: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first bucket for each run's context, and over how many it is split."""
        before = np.roll(counts, 1)
        before[starts] = self.texts
        split = np.minimum(1 + before * self.buckets // (_CROWDED * max(1, self.tokens)), self.buckets)
        return (mix(runs[0].astype(np.uint64)) % np.uint64(self.buckets)).astype(np.int64), split

    def _known(self, runs: np.ndarray, first: np.ndarray, split: np.ndarray) -> np.ndarray:
        """For runs of 2 words and more: the count, and of the context the sum of counts and how many are 1, 2 and more."""
        out = np.zeros((self.order - 1, runs.shape[1], 5), np.int64)
        asked = np.repeat(np.arange(len(split)), split)
        buckets = (first[asked] + np.arange(len(asked)) - np.repeat(np.cumsum(split) - split, split)) % self.buckets
        by = np.argsort(buckets, kind="stable")
        cuts = np.searchsorted(buckets[by], np.arange(self.buckets + 1))
        for k in range(self.buckets):
            own = asked[by[cuts[k] : cuts[k + 1]]]
            node = np.zeros(len(own), np.int64)
            for length in range(2, self.order + 1):
                name = f"{length}-{{}}-{k}".format
                if not len(own) or name("words") not in self._files:
                    break
                bounds = self._files[name("parents")]
                node = _within(self._files[name("words")], bounds[node], bounds[node + 1], runs[length - 2, own])
                own, node = own[node >= 0], node[node >= 0]
                bounds, known = self._files[name("first")], out[length - 2]
                low, high = bounds[node], bounds[node + 1]
                found = self._small(name("contexts"), node)
                known[own, 1:4] += found
                known[own, 4] += high.astype(np.int64) - low - found[:, 1] - found[:, 2]
                at = _within(self._files[name("next")], low, high, runs[-1, own])
                known[own[at >= 0], 0] += self._small(name("counts"), at[at >= 0])[:, 0]
        return out

    def score(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Per text: tokens, those known from training, and log10 probabilities of the
        add-one word model (``base_score``) and of this one (``score``)."""
        hashes, starts = _tokens(texts)
        numbers, seen, follows = self.words(hashes, follows=True)
        base = np.log10((seen + 1) / (self.tokens + self.distinct + 1))
        taken = np.array(self.discounts[0])
        rest = taken[1:] @ np.array(self.followers) / self.pairs if self.pairs else 1.0
        chance = np.maximum(follows - taken[np.minimum(follows, 3)], 0) / max(1, self.pairs) + rest / (self.distinct + 1)
        runs = _runs(numbers.astype(np.uint32), starts, self.order)
        for taken, known in zip(self.discounts[1:], self._known(runs, *self.parts(runs, seen, starts))):
            taken, (count, total, *kinds) = np.array(taken), known.T
            back = np.where(total > 0, taken[1:] @ np.array(kinds) / np.maximum(total, 1), 1.0)
            chance = np.maximum(count - taken[np.minimum(count, 3)], 0) / np.maximum(total, 1) + back * chance
        sums = [np.add.reduceat(x, starts) if len(starts) else x[:0] for x in ((seen > 0).astype(np.int64), base, np.log10(chance))]
        return dict(zip(("n_tokens", "n_known", "base_score", "score"), [np.diff(np.append(starts, len(hashes))), *sums]))


def train(docs: DataFrame, path: str, order: int = 3) -> NgramModel:
    """Learn runs of up to ``order`` words (2 or more) from all rows of ``docs.text``; store the model below ``path``.

    ``path`` is a new folder that the driver and all workers mount.  Words are lower-cased
    (A-Z) and parted by white space; each text ends with one more token, and null texts
    are empty.  The number of files grows with the text, so that each stays small.
    """
    if order < 2:
        raise ValueError("a model needs runs of two words or more")
    checkpoint_root(docs.sparkSession)
    if ":" in path.split("/")[0] and not path.startswith("file:"):
        raise ValueError("the model's folder must be one that workers mount, to map its files into memory")
    path = local_path(path)
    size, texts = docs.agg(F.sum(F.octet_length("text").cast("long")), F.count("*")).first()
    buckets, word_buckets = max(16, 4 + (size or 0) // _TEXT_PER_BUCKET), 1 + (size or 0) // _TEXT_PER_WORDS

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        """The tokens of some texts at a time, and where these start."""
        parts, size = [], 0
        for batch in batches:
            for texts in slices(batch.column(0)):
                parts.append(_tokens(texts))
                size += len(parts[-1][0])
                if size >= _COUNTED:
                    yield parts
                    parts, size = [], 0
        if parts:
            yield parts

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for parts in held(batches):
            words = np.sort(np.concatenate([tokens for tokens, _ in parts]))
            first = np.flatnonzero(np.append(True, words[1:] != words[:-1]))
            words, counts = words[first], np.diff(np.append(first, len(words)))
            yield _rows(words % np.uint64(word_buckets), words[None], counts)

    def number_words(table: pa.Table) -> pa.Table:
        bucket, (words, counts) = table.column("bucket")[0].as_py(), _merged(table, np.uint64, 1)
        by = np.argsort(words[0])
        words = words[0, by]
        first = np.flatnonzero(np.append(True, words[1:] != words[:-1]))
        words, counts = words[first], np.add.reduceat(counts[by].astype(np.int64), first)
        frequent = np.argsort(-counts, kind="stable")
        rank = np.empty(len(words), np.uint32)
        rank[frequent] = np.arange(len(words))
        _save(path, f"word-{bucket}", words)
        _save(path, f"word-rank-{bucket}", rank)
        _save(path, f"word-counts-{bucket}", counts[frequent].astype(np.min_scalar_type(counts.max())))
        return pa.Table.from_batches([_stats(0, counts)])

    found = docs.select("text").mapInArrow(count_words, _SCHEMA).groupBy("bucket").applyInArrow(number_words, _SCHEMA).select("stats").collect()
    os.makedirs(path, exist_ok=True)
    model = NgramModel(path, order, buckets, word_buckets, sum(r.stats[6] for r in found), sum(r.stats[5] for r in found), texts)

    def count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for parts in held(batches):
            runs, own = [], []
            while parts:
                hashes, starts = parts.pop()
                numbers, counts = model.words(hashes)
                runs.append(_runs(numbers.astype(np.uint32), starts, order))
                first, split = model.parts(runs[-1], counts, starts)
                own.append((first + (mix(runs[-1][-1].astype(np.uint64)) % split.astype(np.uint64)).astype(np.int64)) % buckets)
            # The bucket depends on the run alone, so equal runs are counted together.
            runs, counts = _summed(np.concatenate([np.concatenate(own).astype(np.uint32)[None], np.concatenate(runs, axis=1)]), np.ones(sum(map(len, own)), np.int64))
            yield _rows(runs[0], runs[1:], counts)

    def store_runs(table: pa.Table) -> pa.Table:
        bucket, (runs, counts) = table.column("bucket")[0].as_py(), _merged(table, np.uint32, order)
        out = []
        for length in range(order, 1, -1):
            runs, counts = _summed(runs, counts)
            _save_tree(path, bucket, runs, counts)
            out.append(_stats(length, counts))
            # A shorter run counts the different words before it; at a text's start there are none, and it counts itself.
            counts = np.where(runs[-3] == _START, counts, 1) if length > 2 else np.ones(len(counts), np.int64)
            runs = np.delete(runs, -2, axis=0)
        runs, counts = _summed(runs, counts)
        return pa.Table.from_batches([*out, _rows((runs[0] - 1) % word_buckets, runs, counts)])

    def store_follows(table: pa.Table) -> pa.Table:
        bucket = table.column("bucket")[0].as_py()
        if bucket < 0:
            return table
        numbers, counts = _summed(*_merged(table, np.uint32, 1))
        follows = np.zeros(len(np.load(f"{path}/word-{bucket}.npy", mmap_mode="r")), np.min_scalar_type(counts.max()))
        follows[(numbers[0] - 1) // word_buckets] = counts
        _save(path, f"word-follows-{bucket}", follows)
        return pa.Table.from_batches([_stats(1, counts)])

    totals = np.zeros((order + 1, 6), np.int64)
    runs = docs.select("text").mapInArrow(count_runs, _SCHEMA).groupBy("bucket").applyInArrow(store_runs, _SCHEMA)
    for (stats,) in runs.groupBy("bucket").applyInArrow(store_follows, _SCHEMA).select("stats").collect():
        totals[stats[0]] += stats[1:]
    follow = totals[1].tolist()
    followers = (follow[0], follow[1], follow[4] - follow[0] - follow[1])
    discounts = tuple(tuple(_discounts(t[:4])) for t in totals[1:].tolist())
    return NgramModel(path, order, buckets, word_buckets, model.tokens, model.distinct, texts, discounts, follow[5], followers)


def score(model: NgramModel, text: str = "text") -> Column:
    """A column with ``n_tokens, n_known, base_score, score`` of a text column; null texts are empty."""

    @arrow_udf("n_tokens long, n_known long, base_score double, score double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = ["n_tokens", "n_known", "base_score", "score"]
        for texts in batches:
            parts = [model.score(part) for part in slices(texts, _SCORED)] or [model.score(texts)]
            yield pa.StructArray.from_arrays([pa.array(np.concatenate([p[n] for p in parts])) for n in names], names)

    return scored(text)
