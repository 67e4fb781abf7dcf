"""Passages in which a text repeats itself over and over, and the text without the repeats.

A run is a stretch of words in which words `period` apart are equal. Texts are
read from left to right. Every completed block of 2, 4, 8, ... words becomes a
catcher: it waits for its own copy at the distances that its size is in charge
of. Each appended word completes one window of every size, and that suffix is
compared with the catcher in charge. A match is a square, which is extended to
its run. A run of period p with enough repeats holds a whole block of the size
in charge of p together with its copy, so none is missed.

Comparisons use fingerprints, for all appended words at once; what they find is
checked on the words themselves.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Words appended at a time, which bounds the arrays of one comparison.
WORDS_PER_STEP = 1 << 16
_MIX, _TURN = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


class Level:
    """The catchers of one block size, and the fingerprints of windows of that size that later words may need."""

    def __init__(self, size: int, repeats: int):
        self.size = size
        # A run of period p holds equal words p apart over a stretch of (repeats - 1) * p words,
        # and a stretch of 2 * size - 1 words holds a whole block. Larger periods belong to larger blocks.
        self.least = -(-(2 * size - 1) // (repeats - 1))
        self.most = -(-(4 * size - 1) // (repeats - 1)) - 1
        self.first = 0
        self.prints = np.zeros(0, np.uint64)

    def append(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts of blocks that the new windows repeat, and the distances."""
        new = self.first + len(self.prints)
        self.prints = np.concatenate((self.prints, prints)) if new else prints
        window = np.arange(max(new, self.least), new + len(prints))
        if not len(window):
            return window, window
        block = (window - self.least) & -self.size
        match = np.flatnonzero(self.prints[block - self.first if self.first else block] == self.prints[window[0] - self.first :])
        block, distance = block[match], (window - block)[match]
        near = distance <= self.most
        return block[near], distance[near]

    def forget(self) -> None:
        """Drop fingerprints that neither this level nor the next can still need."""
        spare = len(self.prints) - self.most - 3 * self.size
        if spare > len(self.prints) // 2:
            self.prints = self.prints[spare:].copy()
            self.first += spare


class RunFinder:
    """Finds the runs of a sequence of word numbers that is appended piece by piece."""

    def __init__(self, repeats: int = 4, least_length: int = 6):
        if repeats < 3:
            raise ValueError("runs of fewer than 3 repeats may hold no whole block")
        self.repeats, self.least_length = repeats, least_length
        self.words = np.zeros(0, np.int64)
        self.levels = [Level(1, repeats)]
        self.ends: dict[tuple[int, int], int] = {}  # of stretches of equal words, by period and start
        # For each word, the run over it that ends last: its end and period.
        self.covered_to, self.covered_by = np.zeros(0, np.int64), np.ones(0, np.int64)

    def append(self, words: np.ndarray) -> None:
        before = len(self.words)
        self.words = np.concatenate((self.words, words))
        self.covered_to = np.concatenate((self.covered_to, np.zeros(len(words), np.int64)))
        self.covered_by = np.concatenate((self.covered_by, np.ones(len(words), np.int64)))
        for (period, start), end in list(self.ends.items()):
            if end == before:
                self._extend(start, period, end - period)
        prints = (words.astype(np.uint64) + np.uint64(1)) * _MIX
        prints ^= prints >> np.uint64(29)
        for place, level in enumerate(self.levels):  # grows meanwhile
            self._catch(level, *level.append(prints))
            size = level.size
            if (4 * size - 1) * self.repeats > (self.repeats - 1) * len(self.words):
                break  # no run that fits into the text needs larger blocks
            if level is self.levels[-1]:
                self.levels.append(Level(2 * size, self.repeats))
            larger = self.levels[place + 1]
            # A window of twice the size is made of two neighbours of this size.
            left = level.prints[larger.first + len(larger.prints) - level.first :]
            prints = left[: max(0, len(left) - size)] * _TURN + left[size:]
            prints ^= prints >> np.uint64(31)
        if len(self.words) > len(words):
            for level in self.levels:
                level.forget()

    def _catch(self, level: Level, blocks: np.ndarray, periods: np.ndarray) -> None:
        """Extend the squares that were caught, unless they lie in a known run whose period divides theirs."""
        if not len(blocks):
            return
        order = np.lexsort((blocks, periods))
        blocks, periods = blocks[order], periods[order]
        edges = np.flatnonzero(np.diff(periods, prepend=-1, append=-1))
        for low, high in zip(edges[:-1], edges[1:], strict=True):
            period, starts = int(periods[low]), blocks[low:high]
            known = (self.covered_to[starts] >= starts + period + level.size) & (period % self.covered_by[starts] == 0)
            starts = starts[~known]
            at = 0
            while at < len(starts):
                end = self._extend(int(starts[at]), period, int(starts[at]))
                at = max(at + 1, int(np.searchsorted(starts, end - period)))

    def _extend(self, start: int, period: int, at: int) -> int:
        """Note the whole stretch of equal words `period` apart around `at`, known to reach back to `start`; returns its end."""
        words = self.words
        end = at + _agree(words[at : len(words) - period], words[at + period :]) + period
        start -= _agree(words[:start][::-1], words[period : start + period][::-1])
        long_enough = end - start >= max(self.least_length, self.repeats * period)
        if long_enough or end == len(words):
            self.ends[period, start] = end
        else:
            self.ends.pop((period, start), None)
        if long_enough:
            shorter = self.covered_to[start:end] < end
            self.covered_to[start:end][shorter] = end
            self.covered_by[start:end][shorter] = period
        return end

    def runs(self) -> list[tuple[int, int, int]]:
        """Start, length and smallest period of every run so far, by start and period."""
        found: list[tuple[int, int, int]] = []
        by_end: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for (period, start), end in sorted(self.ends.items()):
            if end - start < max(self.least_length, self.repeats * period):
                continue
            # A stretch with a smaller period dividing this one is that run itself, found again.
            if not any(start >= s and period % p == 0 for s, p in by_end[end]):
                by_end[end].append((start, period))
                found.append((start, end - start, period))
        return sorted(found, key=lambda run: (run[0], run[2]))


def _agree(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading elements are equal; looks at twice as many each time."""
    done, step, size = 0, 16, min(len(a), len(b))
    while done < size:
        differs = a[done : min(done + step, size)] != b[done : min(done + step, size)]
        if differs.any():
            return done + int(differs.argmax())
        done, step = min(done + step, size), 2 * step
    return size


def find_runs(words: list[str], repeats: int = 4, least_length: int = 6) -> list[tuple[int, int, int]]:
    """Start, length and period of every run of at least `repeats` periods and `least_length` words."""
    finder = RunFinder(repeats, least_length)
    number = defaultdict(count().__next__)
    for first in range(0, len(words), WORDS_PER_STEP):
        piece = words[first : first + WORDS_PER_STEP]
        finder.append(np.fromiter(map(number.__getitem__, piece), np.int64, len(piece)))
    return finder.runs()


def collapse(words: list[str], runs: list[tuple[int, int, int]]) -> list[str]:
    """The words without those that repeat an earlier part of a run."""
    kept, at = [], 0
    for first, end in sorted((start + period, start + length) for start, length, period in runs):
        kept += words[at:first]
        at = max(at, end)
    return kept + words[at:]


def collapse_runs(documents: DataFrame, repeats: int = 4, least_length: int = 6) -> DataFrame:
    """Per document: doc_id, runs (start, length and period in words, by start and period), collapsed.

    collapsed holds the words that remain when each run keeps only its first
    period, joined by single spaces. A null or empty text has no runs and collapses
    to an empty one. Time grows with n log n for a text of n words, however it
    repeats. Rows are judged one by one, whatever their doc_id; other columns are ignored.
    """
    run_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, texts = [], []
            for value in batch.column(1):
                words = WORD.findall(value.as_py() or "")
                found = find_runs(words, repeats, least_length)
                runs.append([dict(zip(("start", "length", "period"), run, strict=True)) for run in found])
                texts.append(" ".join(collapse(words, found)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(runs, run_type), pa.array(texts, pa.string())], ["doc_id", "runs", "collapsed"])

    key_type = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {key_type}, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return documents.select("doc_id", "text").mapInArrow(find, schema)
