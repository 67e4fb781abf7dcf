"""The manifest, chat formatting and periodic runs, against plain restatements of their rules."""

import random
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starloom.llm import chat_format, manifest, periodic_runs, queries


def sha(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def leaf_of(row):
    return sha(*["-" if value is None else f"{len(str(value).encode())}:{value}" for value in row])


def tree_of(nodes):
    levels = [nodes]
    while len(nodes) > 1:
        nodes = [sha(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
        levels.append(nodes)
    return levels


def siblings(levels, i):
    for nodes in levels[:-1]:
        first = i - i % 3
        yield from nodes[first:i] + nodes[i + 1 : first + 3]
        i //= 3


DOCUMENTS = "doc_id long, source string, lang string, n_chars long, text string"


@pytest.mark.parametrize("levels", [1, 6])
def test_manifest_matches_plain_trees(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "RANKS_PER_SPAN", 5)
    rows = [(i, ["a", "a", "a", "é", None][i % 5], None if i % 7 == 0 else "fr", i, f"text\n{i}") for i in range(60)]
    rows += [(1 << 60, "alone", None, None, None), (None, "", "fr", 0, ""), (3, "a", "fr", 3, "same id"), (3, "a", "fr", 3, "same id"), (99, "a", "", 10**6, "x" * 10**6)]
    table = spark.createDataFrame(rows, DOCUMENTS).withColumns({"digest": F.lit("clashes"), "received_text": F.replace("text", F.lit("\n"), F.lit(""))})
    found = manifest.merkle_manifest(table, {"text": "received_text"}, levels)  # blocks of three leaves make several storeys
    found = found.withColumn("siblings", F.translate("proof", "./", "")).collect()

    names = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    own = {s: sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r))) for s in names}
    trees = {s: tree_of([leaf_of(r) for r in own[s]]) for s in names}
    top = tree_of([trees[s][-1][0] for s in names])
    expected = []
    for place, name in enumerate(names):
        for i, row in enumerate(own[name]):
            proof = sha(*siblings(trees[name], i), *siblings(top, place))
            expected.append((row[0], leaf_of(row), trees[name][-1][0], top[-1][0], proof, "\n" not in (row[4] or "")))
    assert sorted(map(str, expected)) == sorted(str((r.doc_id, r.leaf, r.subroot, r.root, sha(r.siblings), r.verified)) for r in found)
    assert all((r.folded_root == r.root) == r.verified for r in found)
    digests = queries.verify_manifest(table).select("root", "proof_sha256", "verified").collect()
    assert sorted(map(str, digests)) == sorted(f"Row(root='{r.root}', proof_sha256='{sha(r.siblings)}', verified={r.verified})" for r in found)


def test_manifest_of_nothing_and_of_one_document(spark):
    table = spark.createDataFrame([(1, None, None, None, None)], DOCUMENTS)
    assert manifest.merkle_manifest(table.limit(0)).count() == 0
    [row] = manifest.merkle_manifest(table).collect()
    assert row.leaf == row.subroot == row.root == row.folded_root == sha("1:1", "-", "-", "-", "-")
    assert row.proof == ""


# Made-up turns that imitate the markers of the template.
CONFUSING = st.lists(st.sampled_from(["\\", "### ", "###", " ", "</turn>", "</turn>\n", "\n", ": ", ":", "user", "é", "🙂"]), max_size=8).map("".join)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.tuples(CONFUSING, CONFUSING), max_size=4))
def test_every_conversation_reads_back(turns):
    text = "".join(chat_format.render_turn(role, content) for role, content in turns)
    assert [turn[:2] for turn in chat_format.read_turns(text)] == turns


def test_only_misleading_text_is_escaped():
    plain = r"C:\new ### 1: <b> \alpha: x"
    assert chat_format.render_turn("user", "Price: 5 \\ 2") == "### user: Price: 5 \\ 2</turn>\n"
    assert chat_format.render_turn("user", plain) == "### user: " + plain.replace("###", "\\###") + "</turn>\n"


def test_chat_digests(spark):
    rows = [
        (1, 1, "assistant", r"b \</turn>"), (1, 0, "user", "a"), (1, 2, "assistant", None), (1, 3, "assistant", "### user: é🙂"),
        (2, None, None, "no role"), (2, 0, "user", "twice"), (2, 0, "user", "twice"), (None, 0, "assistant", "x" * 10**6),
    ]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("turns", F.lit("clashes"))
    found = {r.conv_id: r for r in queries.format_chat(table).collect()}
    turns = {1: [("user", "a"), ("assistant", r"b \</turn>"), ("assistant", ""), ("assistant", "### user: é🙂")], 2: [("", "no role"), ("user", "twice"), ("user", "twice")], None: [("assistant", "x" * 10**6)]}
    assert found.keys() == turns.keys()
    for key, expected in turns.items():
        learnt = "".join(text for role, text in expected if role == "assistant")
        r = found[key]
        assert (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) == (len(expected), sha(*[f"{a}\n{b}\n" for a, b in expected]), len(learnt), sha(learnt))
    assert queries.format_chat(table.limit(0)).count() == 0


def runs_of(words, repeats, least):
    found = []
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            own = words[start:end]
            smallest = not any(own[p:] == own[:-p] for p in range(1, period))
            if end - start >= max(least, repeats * period) and smallest:
                found.append((start, end - start, period))
            start = max(start + 1, end - period + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_match_brute_force_however_words_are_appended(monkeypatch):
    rng = random.Random(8)
    total = 0
    for _ in range(400):
        words = []
        for _ in range(rng.randint(0, 5)):
            words += [rng.choice("abc"[: rng.randint(1, 3)]) for _ in range(rng.randint(1, 9))] * rng.randint(1, 7)
            if rng.random() < 0.2:
                words = words[: rng.randint(0, len(words))] * rng.randint(1, 5)
        words = words[:300]
        monkeypatch.setattr(periodic_runs, "WORDS_PER_STEP", rng.choice([1, 3, 16, 1000]))
        repeats, least = rng.choice([(4, 6), (4, 6), (3, 1), (5, 12)])
        expected = runs_of(words, repeats, least)
        total += len(expected)
        assert periodic_runs.find_runs(words, repeats, least) == expected
        dropped = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert periodic_runs.collapse(words, expected) == [w for i, w in enumerate(words) if i not in dropped]
    assert total > 500


def test_run_digests(spark):
    rows = [(1, "x a b a b\na b a b y"), (2, "a a a a a"), (3, None), (4, ""), (4, "b b b b b b c c c c c c"), (5, "a " * 300_000), (None, "one")]
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumn("runs", F.lit("clashes"))
    found = sorted(map(str, map(tuple, queries.periodic_runs(table).collect())))
    none = (0, None, None, None, None, sha(""))
    expected = [
        (1, 1, 1, 8, 2, 4000, sha("1,8,2\n"), sha("x a b y")), (2, *none, sha("a a a a a")), (3, *none, sha("")), (4, *none, sha("")),
        (4, 2, 0, 6, 1, 6000, sha("0,6,1\n6,6,1\n"), sha("b c")), (5, 1, 0, 300_000, 1, 300_000_000, sha("0,300000,1\n"), sha("a")), (None, *none, sha("one")),
    ]
    assert found == sorted(map(str, expected))
    assert queries.periodic_runs(table.limit(0)).count() == 0
