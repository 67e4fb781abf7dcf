"""A Merkle manifest of a dataset: one digest for its whole content, and a proof for every document.

Every document is a leaf. The leaves of a source form a tree in which up to
three neighbours share a parent, and the tops of the sources form one more
such tree. A receiver who knows only the root can check any single document
with its proof.

Trees are cut into blocks of neighbouring leaves. On the way up, each block
is reduced to its top node, and the tops are the leaves of the next storey,
until one node is left. On the way down, the nodes of a block are cogrouped
with the proof of the block's top: one task then rebuilds the inside of the
block, extends the outer proof to every node, and folds the proofs. No task
holds more than a block, however large a source is.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from starloom.operators.numbering import rank_rows
from starloom.session import materialize

NODES_PER_PARENT = 3
#: Levels of the tree inside one block, which then holds up to 729 nodes.
BLOCK_LEVELS = 6
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# Ranks that share one row of the table that turns ranks into places within sources.
RANKS_PER_SPAN = 1 << 14
#: In a proof, where the node itself stands among its siblings, and what separates the levels.
OWN, LEVEL = ".", "/"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of the values, each with its length in bytes, so that no two rows give the same text."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold_proof(leaf: str, proof: str) -> str:
    """The root that follows from a leaf and its proof."""
    for level in proof.split(LEVEL) if proof else ():
        leaf = digest(level.replace(OWN, leaf))
    return leaf


def merkle_manifest(documents: DataFrame, received: dict[str, str] | None = None, levels: int = BLOCK_LEVELS) -> DataFrame:
    """Per document: doc_id, leaf, subroot (top of its source), root, proof, folded_root and verified.

    `received` names columns that hold a field as it arrived elsewhere, such as
    `{"text": "received_text"}`. folded_root follows from the received fields
    and the proof; a document is verified if it equals the root. A proof lists
    the siblings level by level, with a dot in place of the node itself. Tasks
    handle blocks of `levels` levels, which changes no result.

    Leaves stand in order of doc_id (null first), sources in bytewise order
    (null first). Rows with the same doc_id are leaves of their own, ordered by
    digest. A null field differs from an empty one. Texts of any length are hashed
    where they are read. Other columns are ignored; an empty table gives no rows.
    """
    arrived = [F.col((received or {}).get(field, field)) for field in FIELDS]
    hashed = documents.select("doc_id", "source", leaf_digest([F.col(f) for f in FIELDS]).alias("digest"), leaf_digest(arrived).alias("received"))
    leaves = materialize(_with_places(materialize(hashed, "leaves")), "leaf-places")

    sources = _climb(leaves, levels)
    tops = sources[-1]
    subroots = tops.select(F.lit(0).cast("long").alias("tree"), (F.col("tree") - 1).alias("place"), F.lit(tops.count()).cast("long").alias("members"), "digest")
    dataset = _climb(subroots, levels)
    blocks = dataset[-1].select("tree", F.col("place").alias("block"), F.lit("").alias("proof"), F.col("digest").alias("subroot"), F.col("digest").alias("root"))
    for storey in reversed(dataset[:-1]):
        blocks = _prove(storey, blocks, levels)
    # The lowest nodes of the dataset's tree are the tops of the sources' trees.
    blocks = blocks.select((F.col("block") + 1).alias("tree"), F.lit(0).cast("long").alias("block"), "proof", F.col("digest").alias("subroot"), "root")
    for storey in reversed(sources[1:-1]):
        blocks = _prove(storey, blocks, levels)
    proved = _prove_leaves(leaves, blocks, levels)
    # Keys travel as text: pandas would turn whole numbers beside a null into floats.
    return proved.withColumns({"doc_id": F.col("doc_id").cast(documents.schema["doc_id"].dataType), "verified": F.col("folded_root") == F.col("root")})


def _with_places(leaves: DataFrame) -> DataFrame:
    """Add tree (the source's number from 1), place (within the source, from 0) and members (leaves of the source).

    Leaves are ranked once over all sources. Places follow from the first rank
    of each source, joined by source and span of ranks, so that no join key has many rows.
    """
    order = [F.col(c).asc_nulls_first() for c in ("source", "doc_id", "digest", "received")]
    ranked = rank_rows(leaves, order, "rank").withColumn("span", F.floor(F.col("rank") / RANKS_PER_SPAN))
    spans = ranked.groupBy("source", "span").agg(F.min("rank").alias("first"), F.count(F.lit(1)).alias("rows"))
    spans = materialize(spans.select(F.col("source").alias("of_source"), F.col("span").alias("of_span"), "first", "rows"), "spans")
    sources = spans.groupBy(F.col("of_source").alias("name")).agg(F.min("first").alias("first_rank"), F.sum("rows").alias("members"))
    sources = rank_rows(sources, [F.col("name").asc_nulls_first()], "tree")
    spans = spans.join(sources, F.col("of_source").eqNullSafe(F.col("name")))
    return ranked.join(spans, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("span") == F.col("of_span"))).select(
        F.col("doc_id").cast("string").alias("doc_id"), "digest", "received", "tree", (F.col("rank") - F.col("first_rank")).alias("place"), "members"
    )


def _by_block(nodes: DataFrame, levels: int) -> GroupedData:
    return nodes.groupBy("tree", F.floor(F.col("place") / NODES_PER_PARENT**levels).alias("block"))


def _inside(nodes: list[str], members: int, levels: int) -> Iterator[list[str]]:
    """The nodes of a block and of each level above them, up to its top. `members` counts the nodes of the whole tree."""
    yield nodes
    for _ in range(levels):
        if members == 1:
            return
        nodes = [digest("".join(nodes[i : i + NODES_PER_PARENT])) for i in range(0, len(nodes), NODES_PER_PARENT)]
        members = -(-members // NODES_PER_PARENT)
        yield nodes


def _climb(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """The storeys of all trees: the given nodes, the tops of their blocks, and so on up to one node for each tree."""

    def top(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        members = int(block["members"].iloc[0])
        *_, last = _inside(block.sort_values("place")["digest"].tolist(), members, levels)
        return pd.DataFrame({"tree": [key[0]], "place": [key[1]], "members": [-(-members // NODES_PER_PARENT**levels)], "digest": last})

    storeys = [nodes]
    while True:
        tops = _by_block(storeys[-1], levels).applyInPandas(top, "tree long, place long, members long, digest string")
        storeys.append(materialize(tops, "tree-storey"))
        if (storeys[-1].agg(F.max("members")).first()[0] or 1) == 1:
            return storeys


def _paths(block: pd.DataFrame, outer: str, levels: int) -> list[str]:
    """The proof of every node of a sorted block, whose top has the proof `outer`."""
    *inner, _ = _inside(block["digest"].tolist(), int(block["members"].iloc[0]), levels)
    paths = [outer]
    for nodes in reversed(inner):
        above, paths = paths, []
        for i in range(len(nodes)):
            first = i - i % NODES_PER_PARENT
            siblings = "".join(nodes[first:i]) + OWN + "".join(nodes[i + 1 : first + NODES_PER_PARENT])
            higher = above[i // NODES_PER_PARENT]
            paths.append(siblings + LEVEL + higher if higher else siblings)
    return paths


def _prove(nodes: DataFrame, blocks: DataFrame, levels: int) -> DataFrame:
    """Proofs of the nodes of a storey from those of their blocks; each node is then a block of the storey below."""

    def prove(block: pd.DataFrame, top: pd.DataFrame) -> pd.DataFrame:
        block, top = block.sort_values("place"), top.iloc[0]
        return pd.DataFrame(
            {"tree": block["tree"], "block": block["place"], "digest": block["digest"], "proof": _paths(block, top["proof"], levels), "subroot": top["subroot"], "root": top["root"]}
        )

    schema = "tree long, block long, digest string, proof string, subroot string, root string"
    return _by_block(nodes, levels).cogroup(blocks.groupBy("tree", "block")).applyInPandas(prove, schema)


def _prove_leaves(leaves: DataFrame, blocks: DataFrame, levels: int) -> DataFrame:
    """As `_prove`, for documents, with the root that follows from what was received."""

    def prove(block: pd.DataFrame, top: pd.DataFrame) -> pd.DataFrame:
        block, top = block.sort_values("place"), top.iloc[0]
        proofs = _paths(block, top["proof"], levels)
        folded = list(map(fold_proof, block["received"], proofs))
        return pd.DataFrame({"doc_id": block["doc_id"], "leaf": block["digest"], "subroot": top["subroot"], "root": top["root"], "proof": proofs, "folded_root": folded})

    schema = "doc_id string, leaf string, subroot string, root string, proof string, folded_root string"
    return _by_block(leaves, levels).cogroup(blocks.groupBy("tree", "block")).applyInPandas(prove, schema)
