"""Word hashing over whole Arrow text columns, without a Python object per word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed at once; cuts fall between words, so longer texts take several steps.
SEGMENT = 1 << 20

_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit of the result depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _table(separators: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(separators)] = True
    return table


#: Space, tab, line feed, vertical tab, form feed and carriage return end a word.
WHITE_SPACE = _table(b" \t\n\v\f\r")
#: Every ASCII character but letters and digits ends a word.
PUNCTUATION = _table(bytes(b for b in range(128) if not chr(b).isalnum()))

# A value for each byte; A-Z share those of a-z.
_BYTES = mix(np.arange(1, 257, dtype=np.uint64))
_BYTES[65:91] = _BYTES[97:123]

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash factor and of its inverse, for positions below ``size``."""
    if len(_powers[0]) < size:
        size = max(size, SEGMENT + 4096)
        for k, factor in enumerate((_FACTOR, _INVERSE)):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offset of each row; nulls are empty."""
    texts = pc.fill_null(texts, "") if texts.null_count else texts
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def _cuts(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray):
    """Ranges of about SEGMENT bytes that split no word."""
    at = 0
    while at < len(data):
        end = at + SEGMENT
        if end < len(data):
            row = offsets[np.searchsorted(offsets, end)]
            while end < row:
                found = np.flatnonzero(separators[data[end : min(end + 4096, row)]])
                if len(found):
                    end += found[0]
                    break
                end = min(end + 4096, row)
        end = min(end, len(data))
        yield at, end
        at = end


def word_hashes(texts: pa.Array, separators: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, A-Z lower-cased, and the index of each row's first word.

    The words of row ``i`` are ``hashes[bounds[i]:bounds[i + 1]]``; null and empty texts
    have none.  Memory beyond the result is bounded by SEGMENT or the longest word.
    """
    data, offsets = text_bytes(texts)
    hashes, starts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for at, end in _cuts(data, offsets, separators):
        part = data[at:end]
        apart = separators[part]
        rows = offsets[np.searchsorted(offsets, at, "right") : np.searchsorted(offsets, end)] - at
        before = np.empty(len(part), bool)
        before[0] = True
        before[1:] = apart[:-1]
        before[rows] = True
        after = np.empty(len(part), bool)
        after[-1] = True
        after[:-1] = apart[1:]
        after[rows - 1] = True
        first = np.flatnonzero(before & ~apart)
        last = np.flatnonzero(after & ~apart)
        power, inverse = _power_tables(len(part))
        sums = _BYTES[part]
        sums *= power[: len(part)]
        np.cumsum(sums, out=sums)
        value = sums[last]
        value[first > 0] -= sums[first[first > 0] - 1]
        value *= inverse[first]
        hashes.append(mix(value + (last - first).astype(np.uint64)))
        starts.append(first + at)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def shingles(hashes: np.ndarray, bounds: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct sorted hashes of each row's runs of ``words`` words, and their bounds.

    A row with fewer words has its whole sequence as its only run; one without words
    has none.
    """
    counts = np.diff(bounds)
    runs = np.where(counts >= words, counts - words + 1, np.minimum(counts, 1))
    starts = np.concatenate([[0], np.cumsum(runs)])
    # Where each run begins among the words, and how many words it has.
    begin = np.arange(starts[-1]) + np.repeat(bounds[:-1] - starts[:-1], runs)
    values = np.zeros(len(begin), np.uint64)
    length = np.repeat(np.minimum(counts, words), runs)
    short = bool((length < words).any())
    for k in range(words):
        if short:
            has = length > k
            values[has] = values[has] * np.uint64(_FACTOR) + hashes[begin[has] + k]
        else:
            values *= np.uint64(_FACTOR)
            values += hashes[begin + k]
    values = mix(values + length.astype(np.uint64))
    for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
        values[a:b].sort()
    fresh = np.ones(len(values), bool)
    fresh[1:] = values[1:] != values[:-1]
    fresh[starts[:-1][runs > 0]] = True
    kept = np.concatenate([[0], np.cumsum(fresh)])
    return values[fresh], kept[starts]


def slices(texts: pa.Array, size: int = 1 << 22) -> Iterator[pa.Array]:
    """Parts of a text column with about ``size`` bytes each; a longer text is one part."""
    offsets, at = text_bytes(texts)[1], 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        yield texts.slice(at, end - at)
        at = end
