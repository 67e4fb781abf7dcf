"""Toxicity scores from the passages of a text that stand out.

Each word has a score: the logarithm of how much likelier it is in toxic
texts than in clean ones, held back by a Dirichlet prior where there is
little evidence. Beginnings of words count as well, for languages that
inflect and compound; a word has the best score of its own and its beginnings. Words without firm evidence share one slightly negative
score. A linear scan finds all passages with maximal sums. How high such a
sum gets by chance in a text of some length follows an extreme-value
distribution; what the passages have above that is added up and turned into
a probability.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.llm.batches import in_parts
from starloom.llm.sampling import sample_per_class
from starloom.session import materialize

# Labelled documents of each class that training sees.
TRAINING_ROWS = 10_000
# Hashes that near copies have in common; texts that share a third of their runs of words do so once in 81 times.
SMALLEST_HASHES = 4
# The prior weighs as much as this share of the training documents.
PRIOR_SHARE = 0.1
# A word counts as a sign of toxicity from so many standard errors, and from so high a log-odds, on.
LEAST_ERRORS, LEAST_LOG_ODDS = 2.5, 2.0
# Lengths in bytes of the beginnings of words that count.
BEGINNINGS = range(5, 10)
# Distinct words whose scores a task remembers, and the bytes of the longest ones; others are looked up again.
REMEMBERED, LONGEST_REMEMBERED = 100_000, 64

_FOLD = bytes(c if 97 <= c <= 122 or 48 <= c <= 57 or c > 127 else 32 for c in range(256))


def words_of(text: str) -> list[bytes]:
    return text.lower().encode(errors="replace").translate(_FOLD).split()


def tokens_of(word: bytes) -> list[bytes]:
    """A word and its beginnings, which end on a star."""
    return [word, *(word[:n] + b"*" for n in BEGINNINGS if n <= len(word))]


def best_passages(hits: Sequence[tuple[int, float]], other: float) -> list[tuple[int, int, float]]:
    """All maximal-scoring passages as (first word, last word, sum), in text order.

    `hits` has the place and the positive score of each telling word; every
    other word scores `other`, below 0. Each passage is one that cannot be
    made better by growing or shrinking; they do not overlap (Ruzzo and
    Tompa, 1999). A passage below remembers the sum before and after it, and
    the nearest earlier passage that starts lower. Searches follow these
    links, which keeps the time in proportion to the hits.
    """
    found: list[tuple[int, int, float, float, int]] = []
    total, after = 0.0, 0
    for place, score in hits:
        total += (place - after) * other
        after = place + 1
        first, before = place, total
        total += score
        lower = len(found) - 1
        while True:
            while lower >= 0 and found[lower][2] >= before:
                lower = found[lower][4]
            if lower < 0 or found[lower][3] >= total:
                break
            joined = lower
            first, _, before, _, lower = found[joined]
            del found[joined:]
        found.append((first, place, before, total, lower))
    return [(first, last, end - start) for first, last, start, end, _ in found]


class WordScores(dict):
    """Word -> the best score of it and its beginnings (0 without any), looked up on first use."""

    def __init__(self, lexicon: Mapping[bytes, float]):
        self.lexicon = lexicon

    def __missing__(self, word: bytes) -> float:
        if len(self) >= REMEMBERED:
            self.clear()
        score = max(self.lexicon.get(token, 0.0) for token in tokens_of(word))
        if len(word) <= LONGEST_REMEMBERED:
            self[word] = score
        return score

    def __reduce__(self):
        return WordScores, (self.lexicon,)  # tasks start without the words seen elsewhere


@dataclass
class ToxicityModel:
    lexicon: Mapping[bytes, float]
    other: float
    decay: float = 1.0  # of the extreme-value distribution
    rate: float = 1e-6  # chance passages for each word
    slope: float = 0.0
    intercept: float = 0.0

    def __post_init__(self):
        self.scores = WordScores(self.lexicon)

    def hits(self, words: Sequence[bytes]) -> list[tuple[int, float]]:
        """Place and score of the telling words."""
        scores = list(map(self.scores.__getitem__, words))
        return list(compress(enumerate(scores), scores))

    def passages(self, text: str) -> tuple[float, list[tuple[int, int, float]]]:
        """Evidence of a text and its significant passages."""
        words = words_of(text)
        hits = self.hits(words)
        if not hits:
            return 0.0, []
        # Above this sum, less than one passage is expected by chance in a text of this length.
        chance = max(0.0, math.log(self.rate * len(words)) / self.decay)
        found = [p for p in best_passages(hits, self.other) if p[2] > chance]
        return sum(s - chance for _, _, s in found), found

    def score(self, evidence: float) -> float:
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, self.slope * evidence + self.intercept))))


def fit_logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a logistic regression on one variable, held back slightly towards 0."""
    design, w = np.stack([x, np.ones(len(x))], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        hessian = design.T @ (design * (p * (1 - p))[:, None]) + 0.01 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (y - p) - 0.01 * w)
        w = w + np.clip(step, -2, 2)
    return max(0.0, float(w[0])), float(w[1])


def _one_of_each(documents: DataFrame) -> DataFrame:
    """Drop copies and most near copies of the same label, which would make the words of one text look telling.

    Texts count as near copies if the smallest hashes of their runs of three
    words are all the same. Other texts stay, whatever words they share.
    """
    split = documents.withColumn("words", F.array_remove(F.split(F.lower("text"), r"\s+"), ""))
    runs = F.transform("words", lambda word, i: F.xxhash64(word, F.get("words", i + 1), F.get("words", i + 2)))
    marked = split.select("text", "toxic", F.slice(F.sort_array(F.array_distinct(runs)), 1, SMALLEST_HASHES).alias("smallest"))
    return marked.groupBy("toxic", "smallest").agg(F.min_by("text", F.xxhash64("text")).alias("text")).select("text", "toxic")


def labelled_texts(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """doc_id, text and toxic of about `rows` documents of each class, for `fit_toxicity`.

    Labels are sampled before their texts are looked up, so texts are not shuffled.
    """
    chosen = sample_per_class(labels.select("doc_id", "toxic"), "toxic", "doc_id", rows)
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def fit_toxicity(labelled: DataFrame, key: str = "doc_id", rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit on about `rows` documents of each class; needs the columns text, toxic (0 or 1) and `key`.

    Rows without text or label are left out. The key only chooses the sample.
    Three quarters teach the words, the rest the calibration. Without
    documents of both classes, every text scores their share of toxic ones.
    """
    sample = sample_per_class(labelled.select(key, "text", "toxic"), "toxic", key, rows).where("text is not null and toxic in (0, 1)")
    sample = materialize(_one_of_each(sample).withColumn("teaches", F.pmod(F.xxhash64("text", F.lit(1)), F.lit(4)) > 0), "toxicity-sample")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            with_word = Counter(), Counter()
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                with_word[toxic].update({token for word in set(words_of(text)) for token in tokens_of(word)})
            words = list(with_word[0].keys() | with_word[1].keys())
            yield pa.RecordBatch.from_arrays(
                [pa.array(words, pa.binary()), *(pa.array([c[w] for w in words], pa.int64()) for c in with_word)], ["word", "clean", "toxic"]
            )

    teaching = sample.where("teaches").select("text", F.col("toxic").cast("int"))
    sums = [F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")]
    counts = teaching.mapInArrow(count, "word binary, clean long, toxic long").groupBy("word").agg(*sums)
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    totals = counts.agg(*sums).first()
    if len(sizes) < 2 or not totals["clean"] or not totals["toxic"]:
        share = (sizes.get(1, 0) + 0.5) / (sum(sizes.values()) + 1)
        return ToxicityModel({}, -1.0, intercept=math.log(share / (1 - share)))

    everything = totals["clean"] + totals["toxic"]
    prior = (F.col("clean") + F.col("toxic")) * PRIOR_SHARE
    odds = lambda c: F.log((F.col(c) + prior) / (totals[c] + PRIOR_SHARE * everything - F.col(c) - prior))
    rated = counts.withColumn("log_odds", odds("toxic") - odds("clean")).withColumn(
        "errors", F.col("log_odds") / F.sqrt(1 / (F.col("toxic") + prior) + 1 / (F.col("clean") + prior))
    )
    telling = rated.where((F.col("errors") >= LEAST_ERRORS) & (F.col("log_odds") >= LEAST_LOG_ODDS))
    lexicon = telling.orderBy(F.desc("errors"), "word").collect()  # at most the words of the training texts
    clean, toxic = (totals[c] - sum(r[c] for r in lexicon) for c in ("clean", "toxic"))
    other = min(-1e-3, math.log(toxic / totals["toxic"]) - math.log(clean / totals["clean"])) if clean and toxic else -1e-3
    model = ToxicityModel({bytes(r["word"]): r["log_odds"] for r in lexicon}, other)
    shares = np.array([(r["clean"] + PRIOR_SHARE * (r["clean"] + r["toxic"])) / totals["clean"] for r in lexicon])
    model.decay = _decay(np.array([r["log_odds"] for r in lexicon]), shares, other)
    _calibrate(model, sample.where("not teaches").select("text", F.col("toxic").cast("int")))
    return model


def _decay(scores: np.ndarray, shares: np.ndarray, other: float) -> float:
    """The positive rate at which the expected exponential of a clean word's score is 1 (Karlin and Altschul, 1990)."""
    low, high = 1e-3, 10.0
    for _ in range(60):
        mid = (low + high) / 2
        expected = (shares * np.exp(mid * scores)).sum() + (1 - shares.sum()) * math.exp(mid * other)
        low, high = (mid, high) if expected < 1 else (low, mid)
    return low


def _calibrate(model: ToxicityModel, held_back: DataFrame) -> None:
    """Learn from texts that taught no words how often clean ones have passages, and what evidence is worth."""
    least = min(model.lexicon.values(), default=1.0)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(0).to_pylist():
                words = words_of(text)
                sums = [s for _, _, s in best_passages(model.hits(words), model.other)]
                rows.append((len(words), sums))
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array([n for n, _ in rows], pa.int64()), pa.array([s for _, s in rows], pa.list_(pa.float64()))],
                ["toxic", "words", "sums"],
            )

    rows = held_back.mapInArrow(measure, "toxic int, words long, sums array<double>").collect()
    rows.sort(key=lambda r: (r["toxic"], r["words"], r["sums"]))
    clean = [r for r in rows if not r["toxic"]]
    words = sum(r["words"] for r in clean) or 1
    model.rate = (sum(len(r["sums"]) for r in clean) + 0.5) / (words * math.exp(-model.decay * least))
    evidence = []
    for r in rows:
        chance = max(0.0, math.log(model.rate * max(1, r["words"])) / model.decay)
        evidence.append(sum(s - chance for s in r["sums"] if s > chance))
    model.slope, model.intercept = fit_logistic(np.array(evidence), np.array([r["toxic"] for r in rows], float))


def score_toxicity(documents: DataFrame, model: ToxicityModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Add score (0 to 1) and passages to the columns `keep` of every document, judged by its whole text.

    A passage has first_word and last_word, counted from 0, and its sum. A
    null or empty text has no passages and scores as any text without them.
    Equal rows are judged one by one. Columns outside `keep` are ignored;
    score and passages may not be among them.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)  # bounded by the words of the training texts
    kept = documents.select(*keep).schema
    added = StructType.fromDDL("score double, passages array<struct<first_word:long, last_word:long, sum:double>>")
    names = kept.names + added.names
    passage = pa.struct([("first_word", pa.int64()), ("last_word", pa.int64()), ("sum", pa.float64())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in in_parts(batches):
            results = [model.passages(value.as_py() or "") for value in batch.column(batch.num_columns - 1)]
            passages = [[{"first_word": a, "last_word": b, "sum": s} for a, b, s in found] for _, found in results]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array([model.score(e) for e, _ in results]), pa.array(passages, pa.list_(passage))],
                names,
            )

    return documents.select(*keep, documents["text"].alias("judged_text")).mapInArrow(
        score, StructType(kept.fields + added.fields)
    )
