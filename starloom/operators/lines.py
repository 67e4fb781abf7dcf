"""Each line of a set of files once, and numbered, without moving the records.

A record is wide, and a line that was read twice is rare. So only the keys of
the lines are grouped. What follows from them fits in a few bits per line: was
it read, was it read more than once, and how many lines come before it? This
index has one row for each block of 4,096 lines of a file. The records are
joined with it where they are, and only those read more than once are shuffled
to keep one copy of each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.numbering import bucket_offsets
from starloom.schema import LINEAGE_FIELDS
from starloom.session import materialize

# Lines per word, as a power of two, and words per block, likewise.
_WORD, _BLOCK = 6, 6
# An index of more blocks, about 400 MB, is not sent to every executor. Dense files reach it with a billion lines.
MAX_BLOCKS = 1 << 18
# As many single words take about 100 MB.
MAX_WORDS = 1 << 20
# What `line_words` returns.
LINE_WORDS = "source_file string, _word long, _read long, _repeated long"


def _line() -> Column:
    return F.col("source_line").cast("long")


def _bit() -> Column:
    return _line().bitwiseAND(F.lit((1 << _WORD) - 1)).cast("int")


def _words(lines: DataFrame) -> DataFrame:
    """For 64 lines each of a file: the lines read, and those read more than once, as bits, and the number of lines."""
    reads = lines.groupBy(*LINEAGE_FIELDS).agg(F.count(F.lit(1)).alias("_reads"))
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), _bit())
    return reads.groupBy("source_file", F.shiftright(_line(), _WORD).alias("_word")).agg(
        F.bit_or(mask).alias("_read"),
        F.bit_or(F.when(F.col("_reads") > 1, mask).otherwise(F.lit(0).cast("long"))).alias("_repeated"),
        F.count(F.lit(1)).alias("_rows"),
    )


def _blocks(words: DataFrame) -> DataFrame:
    """The words of each block as three arrays, and the number of lines before each word in the order of files and lines."""
    key = ["source_file", "_word"]
    parts = ["_offset", "_read", "_repeated"]
    place = F.col("_word").bitwiseAND(F.lit((1 << _BLOCK) - 1))
    entry = F.struct(place.alias("key"), F.struct(*parts).alias("value"))
    placed = words.join(bucket_offsets(words, key), key).groupBy("source_file", F.shiftright("_word", _BLOCK).alias("_block"))
    blocks = placed.agg(F.map_from_entries(F.collect_list(entry)).alias("_words"))
    every = F.sequence(F.lit(0).cast("long"), F.lit((1 << _BLOCK) - 1).cast("long"))
    listed = blocks.select("source_file", "_block", F.transform(every, lambda i: F.try_element_at("_words", i)).alias("_words"))
    return listed.select("source_file", "_block", *[F.col(f"_words.{p}").alias(p) for p in parts])


def marked_lines(records: DataFrame, number: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Records whose line was read once, and those of lines read more than once, all copies included.

    With `number`, lines are numbered 1..N by (source_file, source_line) in a
    column of this name. Records without a file or a line number have no
    place in that order and are dropped then; else they are among the copies.
    """
    words = materialize(records.select(*LINEAGE_FIELDS).dropna().transform(_words), "line-words")
    blocks = materialize(_blocks(words), "line-index")
    if blocks.count() <= MAX_BLOCKS:
        blocks = F.broadcast(blocks)
    place = F.shiftright(_line(), _WORD).bitwiseAND(F.lit((1 << _BLOCK) - 1)).cast("int")
    read, repeated, offset = (F.get(c, place) for c in ("_read", "_repeated", "_offset"))
    # The lines of the word up to this one.
    until = F.call_function("shiftrightunsigned", F.lit(-1).cast("long"), F.lit((1 << _WORD) - 1) - _bit())
    numbers = [(offset + F.bit_count(read.bitwiseAND(until))).cast("long").alias(number)] if number else []
    blocked = records.withColumn("_block", F.shiftright(_line(), _WORD + _BLOCK))
    placed = blocked.join(blocks, ["source_file", "_block"], "inner" if number else "left").select(
        *records.columns, *numbers, F.coalesce(F.getbit(repeated, _bit()) == 0, F.lit(False)).alias("_once")
    )
    if number and words.where("_repeated != 0").isEmpty():
        return placed.drop("_once"), placed.drop("_once").limit(0)
    return placed.where("_once").drop("_once"), placed.where(~F.col("_once")).drop("_once")


def distinct_lines(records: DataFrame, number: str | None = None) -> DataFrame:
    """One record for each (source_file, source_line), numbered as in `marked_lines`; records of the same line must be equal."""
    single, copies = marked_lines(records, number)
    return single.union(copies.dropDuplicates(LINEAGE_FIELDS))


def _placed_line() -> Column:
    """Lines without a number count as one line of their file, before all others."""
    return F.coalesce(_line(), F.lit(-1 << 63))


def line_words(lines: DataFrame) -> DataFrame:
    """The lines of a table as bits: one row for each 64 lines of a file, in any number of parts that may overlap."""
    return lines.select("source_file", _placed_line().alias("source_line")).transform(_words).select("source_file", "_word", "_read", "_repeated")


def unseen_lines(records: DataFrame, seen: DataFrame) -> DataFrame:
    """One record for each (source_file, source_line) that is not in `seen`, a union of `line_words`.

    Records are filtered where they are. Only the words with a line to leave out
    are sent to them, and only new lines read more than once are shuffled.
    """
    known = seen.groupBy("source_file", "_word").agg(F.bit_or("_read").alias("_seen"))
    words = line_words(records).join(known, ["source_file", "_word"], "left")
    old = F.coalesce("_seen", F.lit(0).cast("long")).bitwiseAND(F.col("_read"))
    marked = words.select("source_file", "_word", old.alias("_old"), "_repeated").where("_old != 0 or _repeated != 0")
    marked = materialize(marked, "known-lines")
    found = marked.agg(F.count(F.lit(1)), F.count_if(F.col("_repeated").bitwiseAND(F.bitwise_not("_old")) != 0)).first()
    if not found[0]:
        return records
    if found[0] <= MAX_WORDS:
        marked = F.broadcast(marked)
    bit = _placed_line().bitwiseAND(F.lit((1 << _WORD) - 1)).cast("int")
    old, repeated = (F.coalesce(F.getbit(c, bit) == 1, F.lit(False)) for c in ("_old", "_repeated"))
    placed = records.withColumn("_word", F.shiftright(_placed_line(), _WORD)).join(marked, ["source_file", "_word"], "left").where(~old)
    single = placed.where(~repeated).select(*records.columns)
    if not found[1]:
        return single
    return single.union(placed.where(repeated).select(*records.columns).dropDuplicates(LINEAGE_FIELDS))
