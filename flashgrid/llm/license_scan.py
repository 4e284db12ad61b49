"""License wording in texts, found by templates with optional and replaceable regions.

All templates are compiled into one automaton over words.  A text's words are looked up in
the templates' vocabulary as whole columns, and the automaton runs only where two
neighbouring words can begin a template.  It accepts a stretch of text if its mandatory
wording is there word by word; case, punctuation and white space don't count.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from flashgrid.llm.license_templates import PHRASES, TEMPLATES
from flashgrid.llm.words import PUNCTUATION, slices, word_hashes

_MARK = re.compile(r'(<<beginOptional>>|<<endOptional>>|<<var;match="[^"]*">>)')
_ANY = re.compile(r"\.\{(\d+),(\d+)\}")
_SPANS = "array<struct<label: string, phrase: boolean, first: bigint, after: bigint>>"
#: Transitions that a task keeps; beyond them it starts anew.
_KEPT = 1 << 20


class TemplateAutomaton:
    """All templates as one automaton: states, and the words that lead from each to others.

    ``phrases`` and ``templates`` map labels to lists of templates.  One that can begin with
    any word, or match no words, or has an unclosed region is a ``ValueError``.
    """

    def __init__(self, phrases: Mapping[str, list[str]], templates: Mapping[str, list[str]]):
        self._steps: list[list[tuple[int, int]]] = [[]]  # (word, next state)
        self._skips: list[list[int]] = [[]]
        self.labels: dict[int, tuple[str, bool]] = {}
        self._words: dict[str, int] = {}
        for is_phrase, source in ((True, phrases), (False, templates)):
            for label, texts in source.items():
                for text in texts:
                    self.labels[self._template(text)] = label, is_phrase
        hashes, bounds = word_hashes(pa.array(list(self._words), pa.string()), PUNCTUATION)
        order = np.argsort(hashes)
        self.vocabulary, self._number = hashes[order], order.astype(np.int32)
        self.start = self._closed({0})
        self._known: dict[tuple, frozenset] = {}
        self._pairs = self._openings()

    def _word(self, word: str) -> int:
        return self._words.setdefault(word, len(self._words))

    def _state(self) -> int:
        self._steps.append([])
        self._skips.append([])
        return len(self._steps) - 1

    def _wording(self, state: int, text: str) -> int:
        """States for plain words after ``state``; the last one."""
        for word in re.findall(r"[a-z0-9\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)):
            after = self._state()
            self._steps[state].append((self._word(word), after))
            state = after
        return state

    def _choice(self, state: int, choices: str) -> int:
        """States for replaceable wording."""
        ends = []
        for choice in choices.split("|"):
            many = _ANY.fullmatch(choice.strip())
            if not many:
                ends.append(self._wording(state, choice))
                continue
            at = state
            for k in range(int(many[2])):
                ends += [at] if k >= int(many[1]) else []
                after = self._state()
                self._steps[at].append((-1, after))
                at = after
            ends.append(at)
        after = self._state()
        for end in ends:
            self._skips[end].append(after)
        return after

    def _template(self, text: str) -> int:
        state, open_regions = self._state(), []
        first = state
        self._skips[0].append(state)
        for part in _MARK.split(text):
            if part == "<<beginOptional>>":
                # A state of its own, so that what precedes the region isn't skipped with it.
                after = self._state()
                self._skips[state].append(after)
                open_regions.append(after)
                state = after
            elif part == "<<endOptional>>":
                if not open_regions:
                    raise ValueError(f"an optional region ends before it begins: {text!r}")
                after = self._state()
                self._skips[state].append(after)
                self._skips[open_regions.pop()].append(after)
                state = after
            elif part.startswith("<<var"):
                state = self._choice(state, part[len('<<var;match="'):-len('">>')])
            else:
                state = self._wording(state, part)
        if open_regions:
            raise ValueError(f"an optional region doesn't end: {text!r}")
        begin = self._closed({first})
        if state in begin or any(word < 0 for s in begin for word, _ in self._steps[s]):
            raise ValueError(f"a template must begin with a word of its own: {text!r}")
        return state

    def _closed(self, states: set[int]) -> frozenset:
        """The states and all that follow them without a word."""
        found, left = set(states), list(states)
        while left:
            for after in self._skips[left.pop()]:
                if after not in found:
                    found.add(after)
                    left.append(after)
        return frozenset(found)

    def _next(self, states: frozenset, word: int) -> frozenset:
        return self._closed({after for s in states for own, after in self._steps[s] if own in (word, -1)})

    def _openings(self) -> np.ndarray:
        """For each pair of words whether a template can begin with them; the last number is any other word."""
        size = len(self._words) + 1
        pairs = np.zeros((size, size), bool)
        for word in {word for s in self.start for word, _ in self._steps[s]}:
            after = self._next(self.start, word)
            follow = [own for s in after for own, _ in self._steps[s]]
            if -1 in follow or any(s in self.labels for s in after):
                pairs[word] = True
            pairs[word, [own for own in follow if own >= 0]] = True
        return pairs

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """The vocabulary number of each word; the size of the vocabulary for any other word."""
        place = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[place] == hashes, self._number[place], len(self.vocabulary))

    def find(self, words: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """``row, first word, word after, final state`` of the longest match of each template at each place."""
        if not len(words):
            return
        follow = np.append(words[1:], 0)
        follow[bounds[1:][np.diff(bounds) > 0] - 1] = len(self.vocabulary)
        places = np.flatnonzero(self._pairs[words, follow])
        rows = np.searchsorted(bounds, places, "right") - 1
        for row, place in zip(rows.tolist(), places.tolist()):
            states, at, end, found = self.start, place, int(bounds[row + 1]), {}
            while states and at < end:
                for word in words[at : min(at + 64, end)].tolist():
                    key = states, word
                    states = self._known.get(key)
                    if states is None:
                        if len(self._known) >= _KEPT:
                            self._known.clear()
                        states = self._known[key] = self._next(*key)
                    at += 1
                    if not states:
                        break
                    for state in states & self.labels.keys():
                        found[state] = at
            for state, after in sorted(found.items()):
                yield row, place - int(bounds[row]), after - int(bounds[row]), state


def licenses(text: str | Column = "text", templates: Mapping[str, list[str]] = TEMPLATES, phrases: Mapping[str, list[str]] = PHRASES) -> Column:
    """A struct for each text: ``n_words``, ``found`` and ``score``.

    ``found`` has every place of license wording: its ``label``, whether it is only a
    ``phrase`` that names the license, the ``first`` word and the one ``after`` it, counted from
    0.  ``score`` is the share of the text's words in such places.  Null and empty texts have
    no words and a score of 0.  Words are compared by 64-bit hashes.
    """
    automaton = TemplateAutomaton(phrases, templates)

    @arrow_udf(f"n_words bigint, found {_SPANS}, score double")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [_scanned(part, automaton) for part in slices(batch)]
            yield pa.concat_arrays(parts) if parts else _scanned(batch, automaton)

    return scan(text)


def _scanned(texts: pa.Array, automaton: TemplateAutomaton) -> pa.Array:
    hashes, bounds = word_hashes(texts, PUNCTUATION)
    found = list(automaton.find(automaton.numbers(hashes), bounds))
    counts, covered, reach = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64), [0] * len(texts)
    for row, first, after, _ in found:
        counts[row] += 1
        covered[row] += max(0, after - max(first, reach[row]))
        reach[row] = max(reach[row], after)
    own = [automaton.labels[state] for *_, state in found]
    spans = pa.StructArray.from_arrays([
        pa.array([label for label, _ in own], pa.string()), pa.array([phrase for _, phrase in own], pa.bool_()),
        pa.array([f[1] for f in found], pa.int64()), pa.array([f[2] for f in found], pa.int64()),
    ], ["label", "phrase", "first", "after"])
    words = np.diff(bounds)
    lists = pa.ListArray.from_arrays(np.append(0, np.cumsum(counts)).astype(np.int32), spans)
    return pa.StructArray.from_arrays([pa.array(words.astype(np.int64)), lists, pa.array(covered / np.maximum(words, 1))], ["n_words", "found", "score"])
