"""Token counts of documents under a SentencePiece vocabulary.

No piece of the vocabulary holds a space after another character, so the
count of a text is the sum over its pre-tokens, each a run of spaces and the
text up to the next space. A task counts the pieces of each distinct
pre-token once, joins these counts to the pre-token frequencies of each
document and adds up. Token ids of documents are never built, and no row
leaves its task.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

# U+2581 stands for the space inside SentencePiece, also where a text contains it.
SPACE = "▁"
PRETOKEN = re.compile(" +[^ ]*")
# Distinct pre-tokens whose counts a task remembers, and the characters of the longest ones; others are counted again.
REMEMBERED, LONGEST_REMEMBERED = 500_000, 64


class PieceCounts(dict):
    """Pre-token -> number of pieces, filled on first use."""

    def __init__(self, model_path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        if any(SPACE in piece.lstrip(SPACE) for piece in pieces):
            raise ValueError(f"{model_path} has pieces that reach across spaces")

    def __missing__(self, pretoken: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        # The model itself puts one space before a text; a lone space is one piece.
        count = len(self.model.encode(pretoken[1:])) if pretoken != " " else 1
        if len(pretoken) <= LONGEST_REMEMBERED:
            self[pretoken] = count
        return count

    def total(self, text: str) -> int:
        """Tokens of one text; none for an empty one."""
        if not text:
            return 0
        frequencies = Counter(PRETOKEN.findall(" " + text.replace(SPACE, " ")))
        return sum(times * self[pretoken] for pretoken, times in frequencies.items())


def count_tokens(documents: DataFrame, model_path: str, key: str = "doc_id") -> DataFrame:
    """Per document: its key, n_bytes (UTF-8) and n_tokens, without begin or end tokens.

    `model_path` must be readable on every executor. A null text counts as
    empty: 0 bytes and 0 tokens. Rows with equal or null keys are counted
    one by one. Other columns are ignored.
    """
    key_type = documents.schema[key].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = PieceCounts(model_path)
        for batch in batches:
            sizes, tokens = [], []
            for value in batch.column(1):
                text = value.as_py() or ""
                sizes.append(len(text.encode()))
                tokens.append(counts.total(text))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(tokens, pa.int64())], [key, "n_bytes", "n_tokens"]
            )

    return documents.select(key, "text").mapInArrow(count, f"`{key}` {key_type}, n_bytes long, n_tokens long")
