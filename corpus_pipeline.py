"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept. Its result is
written to the checkpoint folder and read again, so a lost executor costs no
finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import language, mixing, packing, toxicity
from starloom.llm.near_duplicates import group_near_duplicates
from starloom.llm.queries import TOXIC_FROM, vocabulary
from starloom.session import materialize
from starloom.sources.tables import read_table


def _with_text(docs: DataFrame) -> DataFrame:
    """Whole rows as one column beside their text, so that added columns clash with none of theirs."""
    return docs.select(F.struct("*").alias("document"), "text")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language: those whose text is null or has no letter.

    Without any labelled document no language is known, and all stay.
    """
    model = language.fit_languages(docs)
    if model is None:
        return docs
    judged = language.identify_languages(_with_text(docs), model, keep=("document",))
    return judged.where(F.col("lang_pred") != language.UNDETERMINED).select("document.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are toxic by what the labelled ones among them teach."""
    model = toxicity.fit_toxicity(toxicity.labelled_texts(docs, read_table(spark, sf_dir, "labels")))
    judged = toxicity.score_toxicity(_with_text(docs), model, keep=("document",))
    return judged.where(F.col("score") < TOXIC_FROM).select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares 80 percent of its five-word shingles.

    Of rows equal in id and text one stays. Rows without an id stay, unless their texts are equal.
    """
    dropped = group_near_duplicates(docs).where(~F.col("kept") & F.col("doc_id").isNotNull()).select("doc_id")
    text_hash = F.xxhash64("text").alias("text_hash")
    once = docs.select(F.struct("*").alias("document"), "doc_id", text_hash).dropDuplicates(["doc_id", "text_hash"])
    return once.join(dropped, "doc_id", "left_anti").select("document.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until the sources have their target shares."""
    return mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 1,024 tokens."""
    return packing.pack(docs, vocabulary("byte_bpe_50k.tiktoken"), end_id=2)


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("mix", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
