"""Packing tokenised documents into sequences of fixed length.

Best fit runs over the histogram of piece lengths, not over the pieces: the
driver sees one count per length, at most as many as a sequence has tokens.
It yields slots, each for a range of ranks within one length. The pieces
then take their slots by joining on their rank within their length.

Ranks need no sort: the task that tokenises numbers its pieces by length,
and the counts of earlier tasks shift these numbers.
"""

from __future__ import annotations

import base64
import re
import zlib
from collections.abc import Iterator, Mapping
from functools import cached_property
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import materialize

# Added tokens of the vocabulary; where a text spells one out, it becomes that one token.
SPECIAL = {"<|endoftext|>": 50256}
# How the vocabulary's byte-level tokenizer splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG = 100_000
LONG_SPACE = re.compile(rf"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{{{LONG},}}")


class Encoder:
    """Byte-level BPE from a file of base64 tokens and ranks; `special` names tokens that texts may spell out."""

    def __init__(self, ranks_path: str, special: Mapping[str, int]):
        import tiktoken

        with open(ranks_path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.special = dict(special)
        self.texts = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=self.ranks, special_tokens=self.special)

    @cached_property
    def whole(self):
        """Merges the bytes of a text without splitting it first."""
        import tiktoken

        return tiktoken.Encoding("whole", pat_str="(?s).+", mergeable_ranks=self.ranks, special_tokens={})

    def encode(self, text: str) -> bytes:
        """Token ids of a text as little-endian unsigned 32-bit numbers."""
        parts, at = [], 0
        # The splitting pattern gives up on very long white space. That is one piece, but for a last character that joins what follows.
        for space in LONG_SPACE.finditer(text) if len(text) >= LONG else ():
            apart = space.end() == len(text) or text.startswith(tuple(self.special), space.end())
            end = space.end() if apart else space.end() - 1
            parts += self._encode(text[at : space.start()]), self.whole.encode_to_numpy(text[space.start() : end])
            at = end
        parts.append(self._encode(text[at:]))
        return b"".join(ids.astype("<u4").tobytes() for ids in parts)

    def _encode(self, text: str):
        return self.texts.encode_to_numpy(text, allowed_special="all")


class Slots(NamedTuple):
    """Places for the pieces of one length with ranks from first_rank to last_rank.

    Each of the sequences from first_sequence on takes `each` of them, side
    by side from `offset` on.
    """

    length: int
    first_rank: int
    last_rank: int
    first_sequence: int
    each: int
    offset: int


def best_fit(counts: Mapping[int, int], capacity: int) -> list[Slots]:
    """Place `counts[length]` pieces of every length, longest first, each where the least room is left.

    Sequences with equal room are handled together, so the work depends on
    the number of different lengths and not on the number of pieces.
    """
    slots: list[Slots] = []
    room: dict[int, list[tuple[int, int]]] = {}  # free tokens -> runs of sequences (first, how many)
    sequences = 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]

        def fill(first: int, many: int, free: int, each: int) -> None:
            nonlocal rank, left
            slots.append(Slots(length, rank, rank + many * each - 1, first, each, capacity - free))
            rank, left = rank + many * each, left - many * each
            room.setdefault(free - each * length, []).append((first, many))

        for free in sorted(f for f in room if f >= length):
            each, runs = free // length, room.pop(free)
            while runs and left:
                first, many = runs.pop()
                whole = min(many, left // each)
                if whole:
                    fill(first, whole, free, each)
                rest = left if whole < many else 0  # fewer than `each` pieces for the next sequence
                if rest:
                    fill(first + whole, 1, free, rest)
                    whole += 1
                if whole < many:
                    runs.append((first + whole, many - whole))
            if runs:
                room.setdefault(free, []).extend(runs)
            if not left:
                break
        each = capacity // length
        for many, per_sequence in ((left // each, each), (1, left % each)):
            if many and per_sequence:
                fill(sequences, many, capacity, per_sequence)
                sequences += many
    return slots


def cut(tokens: int, capacity: int) -> Iterator[tuple[int, int]]:
    """(start, length) of the pieces of a document: only the first may be shorter than `capacity`."""
    first = tokens % capacity or capacity
    yield 0, first
    for start in range(first, tokens, capacity):
        yield start, capacity


def pack(
    documents: DataFrame,
    ranks_path: str,
    end_id: int,
    special: Mapping[str, int] = SPECIAL,
    capacity: int = 1024,
    key: str = "doc_id",
    with_ids: bool = True,
) -> DataFrame:
    """Pack all documents, each followed by `end_id`, into sequences of at most `capacity` tokens.

    Returns one row per piece: the key, piece (from 0), start (tokens of the
    document before it), length, ids_crc32 (of its ids as little-endian
    unsigned 32-bit numbers), sequence_id, offset (place in the sequence) and, if `with_ids`, the
    ids as such bytes. Only documents above `capacity` are cut. A null text counts as
    empty and yields the end token alone. Rows with equal or null keys are
    packed one by one. Other columns are ignored.
    """
    key_type = documents.schema[key].dataType.simpleString()
    fields = {"piece": "int", "start": "long", "length": "int", "ids_crc32": "long", "task": "int", "in_task": "long"}
    types = [pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64()]
    if with_ids:
        fields, types = fields | {"ids": "binary"}, [*types, pa.binary()]
    end = end_id.to_bytes(4, "little")

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, seen = Encoder(ranks_path, special), TaskContext.get().partitionId(), [0] * (capacity + 1)
        for batch in batches:
            of, rows = [], []
            for i, value in enumerate(batch.column(1)):
                ids = encoder.encode(value.as_py() or "") + end
                for piece, (start, length) in enumerate(cut(len(ids) // 4, capacity)):
                    own = ids[4 * start : 4 * (start + length)]
                    of.append(i)
                    rows.append((piece, start, length, zlib.crc32(own), task, seen[length], own)[: len(types)])
                    seen[length] += 1
            columns = zip(*rows, strict=True) if rows else [[] for _ in types]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(of, pa.int64())), *map(pa.array, map(list, columns), types)], [key, *fields]
            )

    schema = ", ".join([f"`{key}` {key_type}", *(f"{name} {kind}" for name, kind in fields.items())])
    # Written once: a task's numbers are then fixed, even if the task is run again elsewhere.
    pieces = materialize(documents.select(key, "text").mapInArrow(tokenise, schema), "pieces")
    per_task = pieces.groupBy("task", "length").agg(F.count(F.lit(1)).alias("pieces"))
    counts = {r["length"]: r["pieces"] for r in per_task.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()}
    slots = documents.sparkSession.createDataFrame(
        best_fit(counts, capacity),
        "slot_length int, first_rank long, last_rank long, first_sequence long, each long, first_offset long",
    )
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    shifts = per_task.select("task", "length", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("shift"))
    place = F.col("rank") - F.col("first_rank")
    return (
        pieces.join(shifts, ["task", "length"])
        .withColumn("rank", F.col("in_task") + F.col("shift"))
        # The slots are bounded by the number of lengths, not by the data.
        .join(F.broadcast(slots), (F.col("length") == F.col("slot_length")) & F.col("rank").between(F.col("first_rank"), F.col("last_rank")))
        .select(
            key,
            "piece",
            "start",
            F.col("length").cast("long").alias("length"),
            "ids_crc32",
            (F.col("first_sequence") + F.floor(place / F.col("each"))).cast("long").alias("sequence_id"),
            (F.col("first_offset") + place % F.col("each") * F.col("length")).cast("long").alias("offset"),
            *(["ids"] if with_ids else []),
        )
    )
