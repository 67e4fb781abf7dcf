"""Language identification in two steps: the family first, then the language within it.

Texts are described by the frequencies of their letter sequences, one to
three bytes long. Linear support vector machines, one against the rest,
choose the family. Within a family, one machine for each pair of languages
votes, since close relatives differ in other sequences than families do.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starloom.llm.batches import in_parts
from starloom.llm.sampling import sample_per_class

UNDETERMINED = "und"
# ISO 639-1 codes by family; any other code is a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "uralic": "et fi hu",
    "indic": "bn gu hi mr ne pa ur",
    "turkic": "az kk ky tr uz",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}

DIMENSIONS = 2048
# Documents of each language that training sees. Each counts twice: whole, and as a few words from its middle.
TRAINING_ROWS = 600
_FOLD = bytes(c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def features(text: str) -> np.ndarray:
    """Square roots of the frequencies of hashed letter sequences: a vector of length 1, or 0 without letters."""
    words = text.lower().encode(errors="replace").translate(_FOLD).split()
    codes = np.frombuffer(b" %b " % b" ".join(words), np.uint8).astype(np.uint32)
    if not words:
        return np.zeros(DIMENSIONS, np.float32)
    pairs = codes[:-1] * np.uint32(257) + codes[1:]
    triples = pairs[:-1] * np.uint32(257) + codes[2:]
    hashed = np.concatenate([codes, pairs + np.uint32(1 << 20), triples + np.uint32(1 << 28)]) * np.uint32(2654435761)
    counts = np.bincount(hashed >> np.uint32(21), minlength=DIMENSIONS)
    return np.sqrt(counts / len(hashed)).astype(np.float32)


def middle_words(text: str, many: int) -> str:
    """`many` words from the middle of a text, to learn what short texts look like."""
    words = text.split()
    start = max(0, (len(words) - many) // 2)
    return " ".join(words[start : start + many])


def fit_machine(x: np.ndarray, positive: np.ndarray, penalty: float = 1e-4, steps: int = 150) -> np.ndarray:
    """Weights (the last one is the bias) of a linear support vector machine with squared hinge loss.

    Both classes weigh the same. Nesterov's accelerated gradient descent; rows of x have length 1.
    """
    sign = np.where(positive, 1.0, -1.0).astype(np.float32)
    weight = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum())).astype(np.float32)
    w, ahead = np.zeros(x.shape[1] + 1, np.float32), np.zeros(x.shape[1] + 1, np.float32)
    for step in range(steps):
        slack = np.maximum(0, 1 - sign * (x @ ahead[:-1] + ahead[-1]))
        pull = weight * slack * sign
        gradient = np.append(penalty * ahead[:-1] - 2 * (pull @ x), -2 * pull.sum())
        after = ahead - gradient / 4  # 4 bounds the curvature: 2 * (|x|^2 + 1)
        w, ahead = after, after + step / (step + 3) * (after - w)
    return w


class LanguageModel:
    """Machines for families and for pairs of languages, fitted on feature rows and their languages."""

    def __init__(self, x: np.ndarray, languages: np.ndarray):
        self.languages = sorted(set(languages.tolist()))
        family = {code: FAMILY_OF.get(code, code) for code in self.languages}
        self.families = sorted(set(family.values()))
        self.members = [[i for i, code in enumerate(self.languages) if family[code] == f] for f in self.families]
        of_row = np.array([self.families.index(family[code]) for code in languages.tolist()], int)
        self.family_weights = np.array([fit_machine(x, of_row == f) for f in range(len(self.families))]) if len(self.families) > 1 else None
        self.pairs = {}
        for members in self.members:
            for a, b in combinations(members, 2):
                rows = np.isin(languages, [self.languages[a], self.languages[b]])
                self.pairs[a, b] = fit_machine(x[rows], languages[rows] == self.languages[a])

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the language of each row, and a score from 0 to 1."""
        sure = lambda margin: 1 / (1 + np.exp(-4 * margin.astype(float)))
        best, score = np.zeros(len(x), int), np.ones(len(x))
        if self.family_weights is not None:
            margins = x @ self.family_weights[:, :-1].T + self.family_weights[:, -1]
            best, score = margins.argmax(1), sure(margins.max(1))
        language = np.zeros(len(x), int)
        for f, members in enumerate(self.members):
            rows = np.flatnonzero(best == f)
            if len(members) == 1:
                language[rows] = members[0]
                continue
            votes = np.zeros((len(rows), len(members)))
            for (i, a), (j, b) in combinations(enumerate(members), 2):
                weights = self.pairs[a, b]
                for_a = sure(x[rows] @ weights[:-1] + weights[-1])
                votes[:, i] += for_a
                votes[:, j] += 1 - for_a
            language[rows] = np.array(members)[votes.argmax(1)]
            score[rows] *= votes.max(1) / (len(members) - 1)
        return language, score


def fit_languages(labelled: DataFrame, key: str = "doc_id", rows: int = TRAINING_ROWS) -> LanguageModel | None:
    """Fit on about `rows` documents of each language; None if no document has a text and a language.

    `labelled` needs the columns text, lang and `key`; the key only chooses the sample.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang, rows = [], []
            for text, code in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                for part in (text, middle_words(text, 1 + len(text) % 8)):
                    if any(map(str.isalpha, part)):
                        lang.append(code)
                        rows.append(features(part).astype(np.float16).tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(lang, pa.string()), pa.array(rows, pa.binary())], ["lang", "x"])

    sample = sample_per_class(labelled.select(key, "text", "lang"), "lang", key, rows)
    described = sample.where("text is not null").select("text", "lang").mapInArrow(describe, "lang string, x binary")
    table = described.toArrow().sort_by([("lang", "ascending"), ("x", "ascending")])
    if not table.num_rows:
        return None
    x = np.stack([np.frombuffer(v.as_py(), np.float16) for v in table["x"]]).astype(np.float32)
    return LanguageModel(x, np.array(table["lang"].to_pylist(), object))


def identify_languages(documents: DataFrame, model: LanguageModel | None, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Add lang_pred and score (0 to 1) to the columns `keep` of every document, judged by its whole text.

    A text that is null or has no letter is `und` with the score 0, and so is
    every text without a model. Equal rows are judged one by one. Columns
    outside `keep` are ignored; lang_pred and score may not be among them.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(model)  # a few vectors for each pair of languages
    kept = documents.select(*keep).schema
    names = [*kept.names, "lang_pred", "score"]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in in_parts(batches):
            texts = batch.column(batch.num_columns - 1)
            languages, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
            spoken = [(i, t) for i, t in enumerate(texts.to_pylist()) if t and any(map(str.isalpha, t))] if model else []
            if spoken:
                found, sure = model.predict(np.stack([features(t) for _, t in spoken]))
                for (i, _), language, score in zip(spoken, found, sure, strict=True):
                    languages[i], scores[i] = model.languages[language], score
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(languages, pa.string()), pa.array(scores)], names)

    return documents.select(*keep, documents["text"].alias("judged_text")).mapInArrow(
        predict, kept.add("lang_pred", "string").add("score", "double")
    )
