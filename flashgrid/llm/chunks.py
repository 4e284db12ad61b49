"""Encoding texts part by part, each distinct part once."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
import regex

#: What byte-level BPE encodes separately: endings, letters, digits, other signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A blank inside a longer run of white space; there the text can't be cut.
_IN_RUN = re.compile(r"\x20(?!\S)(?<=\s\x20)")
_GROUP = 1 << 17
_LONG = 100


class PartEncoder:
    """Encodes whole texts by a function for lists of parts; a part's ids are bytes.

    The ids of known parts are kept, and so are those of the stretches from one blank to
    the next, which don't depend on their neighbours.  The store is emptied when it is
    full, so memory stays bounded.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]], limit: int = 1_000_000):
        self._encode, self._split, self._limit = encode, regex.compile(SPLIT).findall, limit
        self._known: dict[str, bytes] = {}

    def texts(self, texts: pa.Array) -> Iterator[list[bytes]]:
        """The ids of some texts at a time; null texts have none."""
        group, size = [], 0
        for text in texts:
            text = text.as_py() or ""
            group.append(text)
            size += len(text)
            if size >= _GROUP:
                yield self.group(group)
                group, size = [], 0
        if group:
            yield self.group(group)

    def group(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        rows = [self._cut(text) for text in texts]
        if len(self._known) > self._limit:
            self._known.clear()
        known, keys = self._known, list(chain.from_iterable(rows))
        found = list(map(known.get, keys))
        fresh = {key for key, ids in zip(keys, found) if ids is None}
        if fresh:
            self._learn(fresh)
            found = [known[key] if ids is None else ids for key, ids in zip(keys, found)]
            for key in fresh:
                if len(key) > _LONG:
                    del known[key]
        ends = list(accumulate(map(len, rows), initial=0))
        return [b"".join(found[a:b]) for a, b in pairwise(ends)]

    def _learn(self, keys: set[str]) -> None:
        """Add the ids of new stretches; letters alone are one part, others are split."""
        known = self._known
        words = {key for key in keys if key.isalpha()}
        split = {key: self._split(key[1:] if key[:1] == " " else " " + key) for key in keys - words}
        # A part is looked up like a stretch: with its blank dropped, or one added.
        parts = {part: part[1:] if part[:1] == " " and " " not in part[1:] else " " + part for part in set().union(*split.values())}
        new = {key: " " + key for key in words} | {key: part for part, key in parts.items() if key not in known}
        known.update(zip(new, self._encode(list(new.values()))))
        whole = [(key, b"".join([known[parts[part]] for part in own])) for key, own in split.items()]
        for key in parts.values():
            if len(key) > _LONG:
                known.pop(key, None)
        known.update(whole)

    @staticmethod
    def _cut(text: str) -> list[str]:
        """The stretches of a text, each without the blank before it; the first, which has none, gets one."""
        if _IN_RUN.search(text):
            return [" " + text]
        stretches = text.split(" ")
        stretches[0] = " " + stretches[0]
        return stretches


def id_array(rows: list[bytes]) -> pa.Array:
    """A ``list<int32>`` array from the ids of each row."""
    ends = np.cumsum([0, *map(len, rows)]) // 4
    return pa.ListArray.from_arrays(ends.astype(np.int32), pa.array(np.frombuffer(b"".join(rows), "<i4")))
