"""Groups of near-duplicate documents by the overlap of their word shingles.

Documents with equal shingle sets form a class, and one of each class goes
on. MinHash signatures, cut into bands, bring likely pairs together. For
each pair, the signatures are compared batch by batch, and the pair is given
up as soon as the posterior probability that it is similar enough falls
below a chosen miss probability. Survivors are confirmed on their full
shingle sets.

Within a bucket of equal bands, every document is first compared with the
smallest id only. Buckets that this leaves in several pieces are then
compared as a whole, in blocks that return one row per document, so no
link between pieces is lost and no pairs of a large group become rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.components import smallest_reachable
from starloom.operators.components import connected_components
from starloom.session import materialize

BANDS, ROWS = 21, 6
HASHES = BANDS * ROWS
# Signatures are compared in batches of so many hashes.
BATCH = 21
# A pair is given up when it is similar enough with less than this probability.
MISS = 1e-4
# Documents of one bucket that are compared with as many others at once.
ROWS_PER_BLOCK = 256
# Bytes of text that are hashed at once: the working arrays then fit the processor's cache.
_BYTES_AT_ONCE = 1 << 20

_random = np.random.default_rng(20240229)
_BYTE = _random.integers(0, 1 << 64, 256, np.uint64)
for _upper in range(ord("A"), ord("Z") + 1):
    _BYTE[_upper] = _BYTE[_upper + 32]
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_PLACES = _random.integers(0, 1 << 63, 8, np.uint64) * np.uint64(2) + np.uint64(1)
_FACTORS = (_random.integers(0, 1 << 31, HASHES, np.uint32) * np.uint32(2) + np.uint32(1))[:, None]
_TERMS = _random.integers(0, 1 << 32, HASHES, np.uint32)[:, None]


def _scramble(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of some texts, and where each text's words begin and end in them.

    Words lie between ASCII white space; A to Z count as a to z. The hash of
    a word is a polynomial in its bytes, taken from running sums.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    edges = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[edges[0] : edges[-1]]
    edges = edges - edges[0]
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(edges), np.int64)
    letter = np.append(~_SPACE[data], False)
    cut = np.zeros(len(data) + 1, bool)
    cut[edges] = True
    follows = np.concatenate([[False], letter[:-1]]) & ~cut  # the byte before belongs to the same word, if both are letters
    starts = np.flatnonzero(letter & ~follows)
    ends = np.flatnonzero(np.concatenate([[False], letter[:-1]]) & (~letter | cut))
    powers = np.full(len(data), _BASE)
    powers[0] = 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[data] * np.cumprod(powers), dtype=np.uint64)])
    powers[1:] = _INVERSE
    hashes = _scramble((sums[ends] - sums[starts]) * np.cumprod(powers)[starts])
    return hashes, np.searchsorted(starts, edges)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Per text: the sorted distinct hashes of its sequences of `words` words.

    A text with fewer words has its whole sequence as one; one without words has none.
    """
    hashes, edges = word_hashes(texts)
    runs = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for place in range(words):
        runs += hashes[place : place + len(runs)] * _PLACES[place]
    runs = _scramble(runs)
    for start, end in zip(edges[:-1], edges[1:], strict=True):
        if end - start >= words:
            yield np.unique(runs[start : end - words + 1])
        elif end > start:
            few = (hashes[start:end] * _PLACES[: end - start]).sum(keepdims=True) + _PLACES[-1:] * np.uint64(end - start)
            yield _scramble(few)
        else:
            yield np.zeros(0, np.uint64)


def in_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Cut an array of texts into runs of about `_BYTES_AT_ONCE` bytes."""
    total = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    cuts = np.flatnonzero(np.diff(total // _BYTES_AT_ONCE, prepend=0))
    edges = np.unique([0, *cuts, len(texts)])
    for start, end in zip(edges[:-1], edges[1:], strict=True):
        yield texts[start:end]


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least value of each hash function over a set."""
    least = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    values = shingles.astype(np.uint32)
    for start in range(0, len(values), 4096):
        np.minimum(least, (values[start : start + 4096] * _FACTORS + _TERMS).min(1), out=least)
    return least


@cache
def least_matches(compared: int, percent: int) -> int:
    """The fewest equal hashes of `compared` with which a pair still stays.

    With every similarity equally likely beforehand, the probability that it
    is at least t after m of n matches is that of at most m successes in
    n + 1 trials of chance t.
    """
    t, below = percent / 100, 0.0
    for matches in range(compared + 1):
        below += comb(compared + 1, matches) * t**matches * (1 - t) ** (compared + 1 - matches)
        if below >= MISS:
            return matches
    return compared


def _plausible(left: np.ndarray, right: np.ndarray, percent: int) -> np.ndarray:
    """Rows of two signature tables that no batch of hashes rules out."""
    rows, matches = np.arange(len(left)), np.zeros(len(left), int)
    for start in range(0, HASHES, BATCH):
        batch = slice(start, start + BATCH)
        matches = matches + (left[rows, batch] == right[rows, batch]).sum(1)
        stays = matches >= least_matches(min(start + BATCH, HASHES), percent)
        rows, matches = rows[stays], matches[stays]
    return rows


def _beside(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
    """Add `column` of both documents of each pair."""
    left = table.select(F.col("id").alias("a"), F.col(column).alias("left"))
    right = table.select(F.col("id").alias("b"), F.col(column).alias("right"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right")


def _confirm(pairs: DataFrame, candidates: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets overlap enough."""
    id_type = pairs.schema["a"].dataType.simpleString()

    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                left, right = (np.frombuffer(b"".join(c.to_pylist()), np.uint32).reshape(-1, HASHES) for c in batch.columns[2:])
                yield batch.select([0, 1]).take(pa.array(_plausible(left, right, percent)))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for left, right in zip(batch.column(2), batch.column(3), strict=True):
                left, right = np.frombuffer(left.as_buffer(), np.uint64), np.frombuffer(right.as_buffer(), np.uint64)
                shared = len(np.intersect1d(left, right, assume_unique=True))
                linked.append(100 * shared >= percent * (len(left) + len(right) - shared))
            yield batch.select([0, 1]).filter(pa.array(linked, pa.bool_()))

    schema = f"a {id_type}, b {id_type}"
    plausible = materialize(_beside(pairs, candidates, "signature").mapInArrow(prune, schema), "plausible-pairs")
    return materialize(_beside(plausible, candidates, "shingles").mapInArrow(verify, schema), "links")


def group_near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id") -> DataFrame:
    """Group documents whose sets of `words`-word shingles have a Jaccard similarity of `percent` or more.

    Returns one row per document: the key, n_shingles, component_id (the
    smallest key of its group, reached over any number of links) and kept,
    true for the document that stands for its group. A text that is null or
    has no words is linked with nothing. Rows that repeat a key count as one
    document; a row without a key stays only if no row with a key has the
    same words. Other columns are ignored.
    """
    key_type = documents.schema[key].dataType.simpleString()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, marks, signatures = [], [], []
            for texts in in_slices(batch.column(1)):
                for shingles in shingle_sets(texts, words):
                    sizes.append(len(shingles))
                    sums = shingles.sum(dtype=np.uint64), _scramble(shingles ^ _BASE).sum(dtype=np.uint64)
                    marks.append(np.array(sums).tobytes() if len(shingles) else None)
                    signatures.append(signature(shingles).tobytes() if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(marks, pa.binary()), pa.array(signatures, pa.binary())],
                ["id", "n_shingles", "mark", "signature"],
            )

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [s.tobytes() for texts in in_slices(batch.column(1)) for s in shingle_sets(texts, words)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["id", "shingles"])

    texts = documents.select(F.col(key).alias("id"), "text")
    signed = materialize(texts.mapInArrow(sign, f"id {key_type}, n_shingles long, mark binary, signature binary"), "signatures")
    classes = signed.where("mark is not null").groupBy("mark").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("members"))
    classes = materialize(classes, "equal-sets")

    # One document of each class in its bands; only bands that several share go on.
    band = lambda i: F.xxhash64(i, F.substring("signature", i * (4 * ROWS) + 1, F.lit(4 * ROWS)))
    bands = signed.join(classes.select("id"), "id", "left_semi").dropDuplicates(["id"]).select(
        "id", F.explode(F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), band)).alias("band")
    )
    buckets = bands.groupBy("band").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first <> last")
    shared = materialize(bands.join(buckets.select("band", "first"), "band"), "shared-bands")
    members = shared.select("id").distinct()
    full = texts.join(members, "id", "left_semi").dropDuplicates(["id"]).mapInArrow(sets, f"id {key_type}, shingles binary")
    candidates = materialize(signed.select("id", "signature").dropDuplicates(["id"]).join(full, "id"), "candidates")

    stars = shared.where("id <> first").select(F.col("id").alias("a"), F.col("first").alias("b")).distinct()
    links = _confirm(stars, candidates, percent)
    links = links.union(_link_pieces(shared, links, candidates, percent))
    components = connected_components(links).withColumnsRenamed({"node": "id"})

    groups = classes.join(components, "id", "left").where("members > 1 or component is not null")
    groups = groups.select("mark", F.coalesce("component", "id").alias("component"))
    component = F.coalesce("component", "id")
    return signed.select("id", "n_shingles", "mark").join(groups, "mark", "left").select(
        F.col("id").alias(key), "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept")
    )


def shared_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of every two sets, from products of their incidence matrices."""
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = times > 1
    row, column = row[common[column]], (np.cumsum(common) - 1)[column[common[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    sizes = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, int(common.sum()), 4096):
        part = slice(*np.searchsorted(column, [start, start + 4096]))
        holds = np.zeros((len(sets), 4096), np.float32)
        holds[row[part], column[part] - start] = 1
        sizes += (holds @ holds.T).astype(np.int64)
    return sizes


def _link_pieces(shared: DataFrame, links: DataFrame, candidates: DataFrame, percent: int) -> DataFrame:
    """Ties between documents that share a band whose documents are not yet in one component.

    Every two documents of such a band meet in a block, which returns each
    linked document with the smallest id that it reaches there.
    """
    pieces = connected_components(links).withColumnsRenamed({"node": "id"})
    placed = shared.join(pieces, "id", "left").select("band", "id", F.coalesce("component", "id").alias("piece"))
    split = placed.groupBy("band").agg(F.min("piece").alias("low"), F.max("piece").alias("high"), F.count(F.lit(1)).alias("members"))
    split = split.where("low <> high").select("band", F.ceil(F.col("members") / ROWS_PER_BLOCK).alias("parts"))
    own = F.pmod(F.xxhash64("id"), F.col("parts"))
    dealt = placed.join(split, "band").select("band", "id", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other"))
    blocks = dealt.select("band", "id", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))

    def compare(block: pa.Table) -> pa.Table:
        ids = block["id"].to_numpy()
        signatures = np.frombuffer(b"".join(block["signature"].to_pylist()), np.uint32).reshape(-1, HASHES)
        a, b = [], []
        for i in range(len(ids) - 1):
            found = i + 1 + _plausible(np.broadcast_to(signatures[i], (len(ids) - i - 1, HASHES)), signatures[i + 1 :], percent)
            a.append(np.full(len(found), i))
            b.append(found)
        a, b = (np.concatenate([np.zeros(0, int), *parts]) for parts in (a, b))
        if len(a):
            sets = [np.frombuffer(v, np.uint64) for v in block["shingles"].to_pylist()]
            sizes, both = np.array([len(s) for s in sets]), shared_sizes(sets)[a, b]
            close = 100 * both >= percent * (sizes[a] + sizes[b] - both)
            a, b = a[close], b[close]
        least = smallest_reachable(a, b, ids)
        return pa.table({"a": ids[least < ids], "b": least[least < ids]})

    id_type = shared.schema["id"].dataType.simpleString()
    compared = blocks.join(candidates, "id").groupBy("band", "low", "high").applyInArrow(compare, f"a {id_type}, b {id_type}")
    return materialize(compared, "piece-links")
