"""Corpus operators that judge one text at a time, against plain statements of what they do."""

import itertools
import os
import random
import time

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starloom.llm import language, licenses, main_text, packing, token_counts, toxicity

# Made-up texts with odd white space, special strings and characters of several scripts.
PIECES = ["<|endoftext|>", " ", "  ", "\n", "\t", "a", "B", "ß", "é", "1", "²", "🙂", "　", "'s", "-", "\x1c", "\x85", "\xa0", "漢", "\x00", "▁", "word"]


def odd_texts(count):
    rng = random.Random(5)
    return ["", " ", "x" * 5000, *("".join(rng.choices(PIECES, k=rng.randint(1, 12))) for _ in range(count))]


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_counts_match_the_library(spark):
    import sentencepiece

    path = vocabulary("piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = odd_texts(300)
    rows = [*enumerate(texts), (None, None), (1, "again")]
    found = token_counts.count_tokens(spark.createDataFrame(rows, "doc_id long, text string"), path).collect()
    expected = [(i, len((t or "").encode()), len(model.encode(t or ""))) for i, t in rows]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))


def test_packing_covers_every_token_once(spark):
    from tokenizers import Tokenizer

    texts = [*odd_texts(60), "many words here " * 40, None]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    rows = packing.pack(table, vocabulary("byte_bpe_50k.tiktoken"), end_id=2, capacity=32).collect()
    tokenizer = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    for doc_id, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.piece)
        ids = b"".join(bytes(r.ids) for r in own)
        assert [int.from_bytes(ids[i : i + 4], "little") for i in range(0, len(ids), 4)] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert [r.start for r in own] == [sum(x.length for x in own[:i]) for i in range(len(own))]
        assert all(r.length == 32 for r in own[1:])
    by_sequence = itertools.groupby(sorted(rows, key=lambda r: (r.sequence_id, r.offset)), key=lambda r: r.sequence_id)
    for _, members in by_sequence:
        end = 0
        for r in members:
            assert r.offset == end
            end += r.length
        assert end <= 32


def test_white_space_of_any_length_is_encoded():
    from tokenizers import Tokenizer

    encoder = packing.Encoder(vocabulary("byte_bpe_50k.tiktoken"), packing.SPECIAL)
    tokenizer = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    long = " " * 1_000_000
    for text in (long, f"a{long}b", f"a{long}\nb c", f"{long}<|endoftext|>{long}.", "\n" * 300_000 + "\x85x"):
        ids = encoder.encode(text)
        assert [int.from_bytes(ids[i : i + 4], "little") for i in range(0, len(ids), 4)] == tokenizer.encode(text, add_special_tokens=False).ids


def test_best_fit_over_counts_equals_best_fit_over_pieces():
    rng = random.Random(1)
    for _ in range(50):
        counts = {rng.randint(1, 20): rng.randint(1, 30) for _ in range(6)}
        free = []
        for length in sorted(counts, reverse=True):
            for _ in range(counts[length]):
                fits = [f for f in free if f >= length]
                best = min(fits, default=20)
                if fits:
                    free.remove(best)
                free.append(best - length)
        slots = packing.best_fit(counts, 20)
        assert max(s.first_sequence + (s.last_rank - s.first_rank) // s.each for s in slots) + 1 == len(free)


def test_license_notices_with_errors():
    notices = [licenses.Notice(p, label, True) for p, label in licenses.BASE.items()]
    words, found = licenses.find_notices("Under the MIT-License or MIT Licence; gnu generl public license. permit license cc by", notices)
    assert words == 15
    assert [(f.label, f.first_word, f.errors, f.base) for f in found] == [("mit", 2, 0, True), ("mit", 5, 1, False), ("gpl", 7, 1, False), ("cc-by", 13, 0, True)]
    assert licenses.find_notices("", notices) == (0, [])


def test_minimum_cut_is_minimal():
    rng = random.Random(3)
    for _ in range(300):
        n = rng.randint(1, 7)
        evidence = [rng.uniform(-2, 2) for _ in range(n)]
        ties = [(a, b, rng.random() * 1.5) for a in range(n) for b in range(a + 1, n) if rng.random() < 0.5]
        cost = lambda labels: sum(abs(e) for e, x in zip(evidence, labels, strict=True) if (e > 0) != x) + sum(w for a, b, w in ties if labels[a] != labels[b])
        best = min(map(cost, itertools.product([False, True], repeat=n)))
        assert cost(main_text.minimum_cut(evidence, ties)) == pytest.approx(best)


def test_main_text_leaves_out_what_surrounds_the_article(spark):
    page = (
        "<html><head><title>T</title><style>p{}</style></head><body><nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1><p>One\n  two <b>three</b>."
        "<p>Yes.<script>var t='</p>'</script></article><div class='comments'><p>I disagree with all of this, says a reader.</p></div>"
        "<form><label>Mail</label></form><footer>&copy; Site</footer>"
    )
    table = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "v", "")], "page_id long, url string, html string")
    found = {r.page_id: (r.text, r.n_chars) for r in main_text.extract_main_text(table).collect()}
    assert found == {1: ("A & B\nOne two three.\nYes.", 25), 2: ("", 0), 3: ("", 0)}


def test_what_ends_without_an_end_tag_hides_no_text():
    text = "One two three four five six."
    head = "<html><head><meta charset=utf-8><title>T</title><noscript><div>Turn scripts on, please, to read all this.</div></noscript>"
    for rest in (f"<body><p>{text}", f"<p>{text}", f"\n{text}", f"</head><body><p>{text}"):
        assert main_text.main_text(head + rest) == text
    for drawing in ("<svg/>", "<svg><path/><svg/><title/></svg>", "<math/>"):
        assert main_text.main_text(f"<body><article><div>{drawing}{text}</div></article>") == text


def test_titles_as_ids_do_not_make_boilerplate():
    text = "One two three."
    sections = [("related-work", "Related work"), ("discussion", "Discussion"), ("social-impact", "Social impact"), ("search-and-navigation", "Search and Navigation")]
    page = "".join(f'<section id="{i}"><header><h2 id="{i}">{t}</h2></header><p>{text}<p>{text}</section>' for i, t in sections)
    links = '<div id="related"><h2>Related</h2><ul><li><a href=/a>Another page</a><li><a href=/b>One more page</a></ul></div>'
    comments = '<div id="comments"><h2>Comments</h2><p>I disagree with all of this, says a reader.</p></div>'
    found = main_text.main_text(f'<body><article><h2 id="footer">Footer</h2><p>{text}</p>{page}{links}{comments}</article>').split("\n")
    expected = ["Footer", text, *(x for _, t in sections for x in (t, text, text))]
    assert found[: len(expected)] == expected
    assert not {"Another page", "One more page", "Comments", "I disagree with all of this, says a reader."} & set(found)


def test_article_parts_may_have_names_that_sound_like_boilerplate():
    text = "One two three."
    parts = ['<p class="notice">{}</p>', '<section class="discussion"><p>{0}<p>{0}</section>', '<div class="share-of-market">{}</div>', '<h2 class="form">{}</h2>']
    for part in parts:
        page = f"<body><article><p>{text}</p>{part.format('Four five six.')}<p>{text}</p></article>"
        assert main_text.main_text(page).split("\n")[1:-1] == ["Four five six."] * part.count("{"), part
    for part in ('<div class="ad">{}</div>', '<div class="comments"><p>{}</p></div>', '<form class="form">{}</form>', '<div role="search">{}</div>'):
        page = f"<body><article><p>{text}</p>{part.format('Four five six.')}<p>{text}</p></article>"
        assert main_text.main_text(page) == f"{text}\n{text}", part
    links = '<div class="share"><a href=/a>Send it to friends</a></div><div class="related"><ul><li><a href=/b>Another page</a><li><a href=/c>One more</a></ul></div>'
    assert main_text.main_text(f"<body><article><p>{text}</p><p>{text}</p>{links}</article>") == f"{text}\n{text}"


@pytest.mark.parametrize("opened, repeated", [("<div>", "</p>"), ("<b>", "<h2>A</h2>"), ("<i><div><b>", "</i>"), ('<article><div id="related-work">', "<h2>A</h2>")])
def test_open_elements_and_stray_tags_take_linear_time(opened, repeated):
    def seconds(count):
        start = time.process_time()
        main_text.read_blocks(opened * count + repeated * count)
        return time.process_time() - start

    # Eight times the page; sixty-four times as long if each tag visited all open elements.
    assert seconds(16_000) < 24 * max(seconds(2_000), 0.01)


def test_languages_of_held_out_documents(spark, data_dir):
    documents = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    held_out = F.col("doc_id") % 4 == 0
    model = language.fit_languages(documents.where(~held_out))
    judged = language.identify_languages(documents.where(held_out), model, keep=("doc_id", "lang"))
    assert judged.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?"), (4, "½ ² ①")], "doc_id long, text string")
    assert {(r.lang_pred, r.score) for r in language.identify_languages(odd, model).collect()} == {("und", 0.0)}
    assert language.fit_languages(documents.limit(0)) is None


def test_best_passages_are_the_maximal_ones():
    assert toxicity.best_passages([(2, 3.0), (4, 2.0), (90, 1.0)], -0.5) == [(2, 4, 4.5), (90, 90, 1.0)]
    assert toxicity.best_passages([], -0.5) == []


def maximal_passages(scores, first=0):
    """By definition: the best passage (the shortest of equals), and those of what lies left and right of it."""
    sums = [(sum(scores[a:b]), a - b, -a, a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
    best = max(sums, default=(0,))
    if best[0] <= 0:
        return []
    *_, a, b = best
    return [*maximal_passages(scores[:a], first), (first + a, first + b - 1, best[0]), *maximal_passages(scores[b:], first + b)]


def test_best_passages_match_their_definition():
    rng = random.Random(9)
    for _ in range(300):
        scores = [rng.choice([-1.0, -1.0, rng.uniform(0.1, 4)]) for _ in range(rng.randint(0, 25))]
        found = toxicity.best_passages([(i, s) for i, s in enumerate(scores) if s > 0], -1.0)
        assert [p[:2] for p in found] == [p[:2] for p in maximal_passages(scores)]


def test_scattered_hits_take_linear_time():
    # Falling scores keep every passage apart, so each new one has all earlier ones below it.
    hits = [(4 * i, 1.0 - i / 1e6) for i in range(200_000)]
    assert len(toxicity.best_passages(hits, -0.5)) == len(hits)


def test_toxicity_learns_telling_words(spark):
    # Made-up documents: every toxic one holds the invented word "grumbol".
    rng = random.Random(2)
    rows = []
    for i in range(400):
        words = [f"w{rng.randint(0, 300)}" for _ in range(40)]
        if i % 4 == 0:
            words[rng.randint(0, 39)] = "grumbol"
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(table)
    texts = spark.createDataFrame([(1, "w1 w2 grumbol w3"), (2, "w1 w2 w3"), (3, None)], "doc_id long, text string")
    score = {r.doc_id: r.score for r in toxicity.score_toxicity(texts, model).collect()}
    assert score[1] > 0.7 > score[2] == score[3]
    assert toxicity.fit_toxicity(table.limit(0)).lexicon == {}


def test_only_copies_of_the_same_label_collapse(spark):
    # Made-up texts of the same words, in another order each.
    rng = random.Random(4)
    common = [f"w{i}" for i in range(40)]
    texts = [" ".join(rng.sample(common, 40)) for _ in range(200)]
    rows = [(t, i % 2) for i, t in enumerate(texts)]
    copies = [(f" {t.upper()}\n", toxic) for t, toxic in rows[:50]]
    both_labels = [(texts[0], 1), ("", 0), ("one", 0), ("one two", 0)]
    table = spark.createDataFrame([*rows, *copies, *both_labels], "text string, toxic int")
    kept = [(" ".join(r.text.lower().split()), r.toxic) for r in toxicity._one_of_each(table).collect()]
    assert sorted(kept) == sorted([*rows, *both_labels])


def test_texts_are_cut_at_bytes_not_rows():
    from starloom.llm.near_duplicates import in_slices

    texts = pa.array(["a" * 700_000, None, "b" * 700_000, "c"])
    assert pa.concat_arrays(list(in_slices(texts))).equals(texts)
