"""The corpus operations with their production parameters, each as a function of (spark, folder of tables)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import language, licenses, mixing, packing, token_counts, toxicity
from starloom.llm.chat_format import format_conversations, read_conversations
from starloom.llm.main_text import extract_main_text
from starloom.llm.manifest import merkle_manifest
from starloom.llm.near_duplicates import group_near_duplicates
from starloom.llm.nearest_vectors import nearest_vectors
from starloom.llm.periodic_runs import collapse_runs
from starloom.llm.similar_vectors import group_similar_vectors
from starloom.sources.tables import read_table

CONTEXT_TOKENS = 4096
TOXIC_FROM = 0.7


def vocabulary(name: str) -> str:
    """Path of a tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(parts: int, key: str = "doc_id") -> Column:
    """Which of `parts` equal parts a row belongs to, by the CRC-32 of its key as text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % parts


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document go into a mix of half as many words again, sources weighted 3, 1, 2 in turn."""
    planned = mixing.plan_copies(read_table(spark, root, "documents").select("doc_id", "text", "source"), ["doc_id"])
    return planned.select("document.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def identify_language(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learnt from the labelled ones outside the held-out quarter."""
    documents = read_table(spark, root, "documents")
    model = language.fit_languages(documents.where(fold(4) != 2))
    predicted = language.identify_languages(documents, model)
    return predicted.select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score")


def count_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 4,096."""
    counted = token_counts.count_tokens(read_table(spark, root, "documents"), vocabulary("piece_bpe_32k.model"))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def pack_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in training sequences of 1,024 tokens."""
    documents = read_table(spark, root, "documents")
    return packing.pack(documents, vocabulary("byte_bpe_50k.tiktoken"), end_id=2, with_ids=False)


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """How toxic every document is, learnt from the labelled ones outside the held-out third."""
    documents, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    labelled = toxicity.labelled_texts(documents, labels.where(fold(3) != 1))
    scored = toxicity.score_toxicity(documents, toxicity.fit_toxicity(labelled))
    return scored.select("doc_id", (fold(3) == 1).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "passages")


def scan_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License notices in every document: exact places of the base phrases, and labels that misspelt notices add."""
    exact = F.filter("notices", lambda n: n["base"])
    first_words = F.transform(exact, lambda n: n["first_word"])
    labels = lambda found: F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda n: n["label"]))), ",")
    return licenses.scan_licenses(read_table(spark, root, "documents")).select(
        "doc_id",
        "n_words",
        F.size(exact).cast("long").alias("n_base"),
        F.array_min(first_words).alias("first_word"),
        F.array_max(first_words).alias("last_word"),
        labels(exact).alias("base_labels"),
        labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(F.transform("notices", lambda n: n["similarity"])), F.lit(0.0)).alias("score"),
        "notices",
    )


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Which documents repeat others: 85 percent of their three-word shingles in common."""
    return group_near_duplicates(read_table(spark, root, "documents"), words=3, percent=85)


def similar_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Which embeddings repeat others: a cosine of 0.9 or more."""
    return group_similar_vectors(read_table(spark, root, "embeddings"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding, searched among all."""
    return nearest_vectors(read_table(spark, root, "embeddings"), F.col("id") % 100 == 0)


def main_text(spark: SparkSession, root: str) -> DataFrame:
    """The article of every web page, without what surrounds it."""
    return extract_main_text(read_table(spark, root, "pages"))


def verify_manifest(documents: DataFrame) -> DataFrame:
    """Whether each document arrived, with text `received_text`, as the root of the dataset promises."""
    proved = merkle_manifest(documents, received={"text": "received_text"})
    siblings = F.sha2(F.translate("proof", "./", ""), 256)
    return proved.select("doc_id", "leaf", "subroot", "root", siblings.alias("proof_sha256"), "folded_root", "verified")


def format_chat(conversations: DataFrame) -> DataFrame:
    """Digests of every conversation as its formatted text gives it back, and of what a model learns from it."""
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_conversations(format_conversations(conversations)).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(turns, 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def periodic_runs(documents: DataFrame) -> DataFrame:
    """Per document, its runs of four or more repeats: their number, the longest one, and digests of all and of the collapsed text."""
    longest = F.sort_array(F.transform("runs", lambda r: F.struct((-r["length"]).alias("shortness"), r["start"], r["period"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = collapse_runs(documents).withColumn("longest", F.get(longest, F.lit(0)))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("longest.start").alias("start"),
        (-F.col("longest.shortness")).alias("length"),
        F.col("longest.period").alias("period"),
        F.floor(-1000 * F.col("longest.shortness") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
