"""Finding short license notices in texts, also where they are misspelt.

A text is read as lower-case words of letters and digits, joined by single
spaces. A notice with k errors, cut into k + 1 parts, keeps at least one part
intact, so exact searches for the parts find every place worth checking.
There the regex library decides within k errors and gives the span.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

# Notices whose exact places are counted, with their labels.
BASE = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Further notices that are searched in the same way.
FURTHER = {
    "gnu lesser general public license": "lgpl",
    "mozilla public license": "mpl",
    "creative commons attribution": "cc-by",
    "bsd license": "bsd",
}
# One error is allowed for every so many characters of a notice.
CHARACTERS_PER_ERROR = 10
# Words up to this length must be right: one error turns them into other words.
SHORT_WORD = 3

# ASCII letters in lower case and digits stay, other ASCII becomes a space; bytes of other characters stay.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


class Found(NamedTuple):
    """A notice in a text: words first_word to last_word, counted from 0."""

    label: str
    first_word: int
    last_word: int
    errors: int
    similarity: float
    base: bool


class Notice:
    """A phrase to search for, with its seeds and its pattern of bounded errors."""

    def __init__(self, phrase: str, label: str, base: bool):
        import regex

        self.phrase, self.label, self.base = phrase, label, base
        self.exact = f" {phrase} ".encode()
        self.errors = len(phrase) // CHARACTERS_PER_ERROR
        edges = [round(i * len(phrase) / (self.errors + 1)) for i in range(self.errors + 2)]
        self.seeds = [(a, phrase[a:b].encode()) for a, b in zip(edges, edges[1:], strict=False)] if self.errors else []
        words = phrase.split()
        short = next((i for i, w in enumerate(words) if len(w) > SHORT_WORD), len(words))
        fixed, free = " ".join(words[:short]), " ".join(words[short:])
        self.pattern = regex.compile(rf"(?b)(?<= ){fixed + ' ' if fixed else ''}(?:{free}){{e<={self.errors}}}(?= )") if free else None

    def search(self, line: bytes) -> Iterator[tuple[int, int, int]]:
        """(start, end, errors) of the places of this notice in a line of words between single spaces."""
        at = line.find(self.exact)
        while at >= 0:
            yield at + 1, at + len(self.exact) - 1, 0
            at = line.find(self.exact, at + 1)
        seen = set()
        for ahead, seed in self.seeds:
            at = line.find(seed)
            while at >= 0:
                low = max(0, at - ahead - self.errors - 1)
                # Characters beyond ASCII take up to four bytes, so the window allows that many for each error.
                window = line[low : low + len(self.phrase) + 2 + 8 * self.errors].decode(errors="replace")
                match = self.pattern.search(window)
                if match and sum(match.fuzzy_counts):
                    start = low + len(window[: match.start()].encode()) if "�" not in window else line.find(match[0].encode(), low)
                    if start >= 0 and start not in seen:
                        seen.add(start)
                        yield start, start + len(match[0].encode()), sum(match.fuzzy_counts)
                at = line.find(seed, at + 1)


def find_notices(text: str, notices: list[Notice]) -> tuple[int, list[Found]]:
    """Number of words of a text and the notices in it, in text order."""
    words = text.encode().translate(_FOLD).split()
    line = b" %b " % b" ".join(words)
    places = sorted((start, end, errors, i) for i, notice in enumerate(notices) for start, end, errors in notice.search(line))
    found, spaces, counted = [], 0, 0
    for start, end, errors, i in places:
        spaces, counted = spaces + line.count(b" ", counted, start), start
        notice, first = notices[i], spaces - 1
        last = first + line.count(b" ", start, end)
        found.append(Found(notice.label, first, last, errors, 1 - errors / len(notice.phrase), notice.base and not errors))
    return len(words), found


def scan_licenses(documents: DataFrame, key: str = "doc_id") -> DataFrame:
    """Per document: its key, n_words and notices, an array in text order.

    A notice has label, first_word, last_word, errors, similarity (1 if
    exact) and base (an exact place of one of the base phrases). A null or
    empty text has no words and no notices. Rows with equal or null keys are
    scanned one by one. Other columns are ignored.
    """
    key_type = documents.schema[key].dataType.simpleString()
    notice_type = pa.struct(
        [("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("errors", pa.int32()), ("similarity", pa.float64()), ("base", pa.bool_())]
    )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        notices = [Notice(p, label, True) for p, label in BASE.items()] + [Notice(p, label, False) for p, label in FURTHER.items()]
        for batch in batches:
            results = [find_notices(value.as_py() or "", notices) for value in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([n for n, _ in results], pa.int64()),
                    pa.array([[f._asdict() for f in found] for _, found in results], pa.list_(notice_type)),
                ],
                [key, "n_words", "notices"],
            )

    return documents.select(key, "text").mapInArrow(
        scan,
        f"`{key}` {key_type}, n_words long, notices array<struct<label:string, first_word:long, last_word:long, "
        "errors:int, similarity:double, base:boolean>>",
    )
