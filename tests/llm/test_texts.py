"""Token counts, byte-level BPE, page wrappers, fingerprints, the language model and the Jaccard join."""

from __future__ import annotations

import hashlib
import itertools
import math
import os
import struct

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import most_rows_exploded
from filmlens.llm import byte_pairs, fingerprints, jaccard_join, language_model, shingles, signature_tree, token_counts, wrappers

# Invented texts with odd cases: null, empty, special strings, scripts without spaces, one very long word.
TEXTS = [None, "", "  two  spaces\n\n\tand it's 1234!!", "<|endoftext|>x<|endoftext|>", "Été 漢字 \U0001f600 end"]
TEXTS += ["aaaaaaaaaaaa", "abcab" * 3000, "plain words again and again " * 20, "plain words again and again " * 20]


def _docs(spark, texts=TEXTS):
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")


def test_token_counts_match_the_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, "rb") as file:
        got = token_counts.count_tokens(_docs(spark), file.read()).orderBy("doc_id").collect()
    library = tokenizers.Tokenizer.from_file(path)
    assert [r["n_tokens"] for r in got] == [len(library.encode(t or "", add_special_tokens=False).ids) for t in TEXTS]
    assert [r["n_bytes"] for r in got] == [len((t or "").encode()) for t in TEXTS]


def test_encoding_matches_the_library_and_decodes(spark):
    tiktoken = pytest.importorskip("tiktoken")
    got = byte_pairs.digest(_docs(spark)).orderBy("doc_id").collect()
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        ranks = byte_pairs.Vocabulary(file.read()).ranks
    pattern = byte_pairs.SPLIT.pattern
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    for row, text in zip(got, TEXTS):
        ids = library.encode_ordinary(text or "")
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()


def test_a_lower_rank_made_by_a_merge_comes_first():
    """With ab=1, cab=0 the text ababcab needs cab as soon as it can be made."""
    ranks = {b"ab": 5, b"cab": 4, b"abcab": 6} | {bytes([b]): 10 + b for b in range(256)}
    content = b"\n".join(byte_pairs.base64.b64encode(t) + b" " + str(r).encode() for t, r in ranks.items())
    vocabulary = byte_pairs.Vocabulary(content)
    assert vocabulary.merge(b"ababcab") == [b"ab", b"abcab"]
    assert vocabulary.merge_many([b"ababcab"]) == [struct.pack("<2I", 5, 6)]


def test_short_strings_merged_side_by_side_match_single_merges():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        vocabulary = byte_pairs.Vocabulary(file.read())
    random = np.random.default_rng(2)
    strings = [bytes(random.choice(list(b" aeinorstth\xc3\xa9\x00\xff"), n).tolist()) for n in random.integers(1, 65, 500)]
    expected = [b"".join(vocabulary.packed[t] for t in vocabulary.merge(s)) for s in strings]
    assert vocabulary.merge_many(strings) == expected


PAGE = """<!DOCTYPE html><html><head><title>t</title><script>var a="</p>";</script></head><body>
<nav><ul>{menu}</ul></nav><div class="cookie-notice">We use cookies</div><div class=ad>Buy</div>
<article><h1>Title {n} &amp; more</h1><!-- note --><p>First&nbsp;<b>bold</b><br>line<p>Second   <a href="#">link</a>
</article><div id="comments"><p>Nice!</p></div><form>Name</form><footer>&copy;</footer>"""


def test_main_text(spark):
    pages = [(i, f"http://h{i % 2}.example/{i}", PAGE.format(n=i, menu="<li><a>x</a></li>" * (i + 2))) for i in range(6)]
    pages += [(10, None, None), (11, "no url", ""), (12, "http://h0.example/x", "<p>loose text<div class='menu'><a>m</a>")]
    frame = spark.createDataFrame([(*p, "y") for p in pages], "page_id long, url string, html string, text string")
    got = {r["page_id"]: r["text"] for r in wrappers.extract_main_text(frame).collect()}
    assert len(got) == len(pages)
    assert all(got[i] == f"Title {i} & more\n\nFirst bold line\n\nSecond link" for i in range(6))
    assert got[10] == got[11] == ""
    assert wrappers.extract_main_text(frame.where("false")).count() == 0


def test_wrapper_has_repeated_and_optional_parts():
    one, two = (wrappers.stream(f"<ul>{'<li>a</li>' * n}</ul>{more}") for n, more in ((3, ""), (5, "<p>x</p>")))
    assert wrappers.expression(wrappers.align(one, two)) == "<ul> ( <li> # </li> )+ </ul> [ <p> ]? [ # ]? [ </p> ]?"


def _main_texts(spark, pages):
    """The main texts of made-up pages of one host."""
    rows = [(i, "http://h.example/", page) for i, page in enumerate(pages)]
    found = wrappers.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r["text"] for r in sorted(found)]


def test_pages_with_own_ids_and_optional_containers_keep_their_text(spark):
    pages = [f'<body><article id="{name}"><p>Text {name}</article>' for name in ("post-1", "post-2", "about")]
    pages += ["<body><div class=wrap><article><p>Text wrapped</article></div>", "<body><article><p>Text bare</article>"]
    assert _main_texts(spark, pages) == ["Text post-1", "Text post-2", "Text about", "Text wrapped", "Text bare"]


def test_templates_of_one_host_mark_the_article_or_not(spark):
    pages = ["<body><div>Hello</div><article><p>In an article</article>", "<body><div class=text><p>In a div</div>"]
    pages += ["<body><main><p>In main</main><div>More</div>", "<body><div class=text><a>Only a link</a></div>"]
    pages += ["<body><div class=links><a>One</a></div><p>Loose"]
    assert _main_texts(spark, pages) == ["In an article", "In a div", "In main", "Only a link", "Loose"]


@pytest.mark.parametrize(
    "page",
    [
        "<head><title>t</title><meta charset=utf-8><body><p>Whole text",
        "<head><title>t</title><p>Whole text",
        "<body><button>Menu<p>Whole text</p><button>Go</button>",
        "<body><select><option>A<option>B<p>Whole text",
        '<body class="has-sidebar header"><p>Whole text',
        '<body><div class="page header-fixed"><p>Whole text</div><div class="site-header">x</div><div class="ad">y</div>',
    ],
)
def test_unclosed_elements_and_layout_names_keep_the_text(spark, page):
    assert _main_texts(spark, [page]) == ["Whole text"]


STORY = "A long story about matter {n} that goes on and on."


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<article><header><h1>Title {n}</h1></header><p>{s}</p></article>", "Title {n}\n\n{s}"),
        ("<article><div class=post-header><h1>Title {n}</h1></div><p>{s}</p></article>", "Title {n}\n\n{s}"),
        ("<div class=x><p>{s}</p><p>{s}</p></div><article><p>Read {n} too</p></article>", "{s}\n\n{s}"),
        ("<div class=tools>Larger text, smaller text, print or save this page</div><div class=x><p>{s}</p></div>", "{s}"),
        ("<div class=x><p>{s}</p><div class=tools>Larger text, smaller text</div></div>", "{s}"),
        ("<h1>Title {n}</h1><div class=x><p>{s}</p></div><div class=y>We use cookies</div>", "Title {n}\n\n{s}"),
        ("<div class=x><ul><li><a>One {n}</a><li><a>Two</a></ul></div><div class=z><p>{s}</p></div>", "{s}"),
    ],
)
def test_the_host_shows_which_slots_hold_the_article(spark, page, text):
    found = _main_texts(spark, ["<body>" + page.format(n=n, s=STORY.format(n=n)) for n in range(6)])
    assert found == [text.format(n=n, s=STORY.format(n=n)) for n in range(6)]
    assert wrappers.extract("<body>" + page.format(n=0, s=STORY), {}) == ""  # nothing without the wrapper's slots


def test_a_short_page_leans_on_other_hosts(spark):
    page = "<body><div class=a>Buy {a} today</div><div class=b><p>{s}</div>"
    rows = [(i, f"http://h{i % 9}.example/", page.format(a="xyz"[i % 3] * 5, s=STORY.format(n=i) * 4)) for i in range(90)]
    rows += [(100, "http://single.example/", page.format(a="something", s="Short"))]
    found = wrappers.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).where("page_id = 100")
    assert found.first()["text"] == "Short"


def test_fingerprints(spark):
    random = np.random.default_rng(5)
    names = [f"term{i}" for i in range(3000)]
    texts = [" ".join(random.choice(names, random.integers(20, 900))) for _ in range(150)] + ["", None, "x", "x"]
    docs = _docs(spark, texts)
    got = {r["doc_id"]: r for r in fingerprints.compare_with_edits(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        own, following = text or "", texts[(i + 1) % len(texts)] or ""
        taken = len(own) // 4
        assert got[i]["edited_sha256"] == hashlib.sha256((own[: len(own) - taken] + following[:taken]).encode()).hexdigest()
        assert got[i]["n_chars"] == len(own)
    assert got[150]["fingerprint"] == got[151]["fingerprint"] and got[152]["fingerprint"] == got[153]["fingerprint"]
    assert got[152]["near_next"] == 1.0
    assert np.mean([got[i]["near_edited"] > got[i]["near_next"] for i in range(150)]) > 0.95
    assert fingerprints.compare_with_edits(docs.where("false")).count() == 0


def test_fingerprints_shuffle_the_texts_once(spark):
    rows = [(i // 2, f"text {i} " * (i % 7)) for i in range(1000)] + [(None, "no id")]
    found = fingerprints.compare_with_edits(spark.createDataFrame(rows, "doc_id long, text string"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(block") == 2  # the texts, and the first id of each block
    assert "Exchange hashpartitioning(doc_id" not in plan
    longest = [max(rows[2 * i][1], rows[2 * i + 1][1], key=lambda t: (len(t), t)) for i in range(500)]
    edited = [t[: len(t) - len(t) // 4] + longest[(i + 1) % 500][: len(t) // 4] for i, t in enumerate(longest)]
    got = {r["doc_id"]: r["edited_sha256"] for r in found.collect()}
    assert got == {i: hashlib.sha256(t.encode()).hexdigest() for i, t in enumerate(edited)}


def test_an_edited_copy_has_the_fingerprint_of_its_text(spark):
    words = [f"w{i}" for i in range(400)]
    pairs = [(" ".join(words), " ".join(words[100:] + ["w7", "new"])), (" ".join(words[:9]), " ".join(words[50:300]))]
    pairs += [("w1 w2 w2", "w1 w2 w2"), ("w1 w2", "w3 w4"), ("", "w5"), ("w5", ""), ("", ""), (None, "w6"), ("w6", None), (None, None)]
    texts = spark.createDataFrame([(i, *pair) for i, pair in enumerate(pairs)], "doc_id long, text string, copy string")
    terms = spark.createDataFrame([(w,) for w in words[::2] + words[1:20:2]], "term string").select(F.xxhash64("term").alias("term"))
    both = {r["doc_id"]: r for r in fingerprints.fingerprint(texts, terms, ["doc_id"], "copy").collect()}
    own = fingerprints.fingerprint(texts.drop("copy"), terms, ["doc_id"]).collect()
    copies = fingerprints.fingerprint(texts.select("doc_id", F.col("copy").alias("text")), terms, ["doc_id"]).collect()
    parts = ("level", "hashes", "fine")
    assert len(both) == len(own) == len(copies) == len(pairs)
    assert all(r[part] == both[r["doc_id"]][part] for r in own for part in parts)
    assert all(r[part] == both[r["doc_id"]]["copy"][part] for r in copies for part in parts)


def test_terms_that_a_text_shares_with_its_edited_copy_are_looked_up_once(spark):
    rows = [(i, " ".join(f"w{(i * 37 + j) % 5000}" for j in range(100))) for i in range(300)]
    found = fingerprints.compare_with_edits(spark.createDataFrame(rows, "doc_id long, text string"))
    assert most_rows_exploded(found) < 1.5 * 100 * 300


def test_every_term_of_a_long_text_counts(spark):
    """One changed word anywhere in a long text changes its fingerprint, and hardly its likeness."""
    words = [f"w{i}" for i in range(3000)]
    texts = [" ".join(words)] + [" ".join(words[:at] + [f"w{at + 1}"] + words[at + 1 :]) for at in (0, 777, 1500, 2998)]
    docs = _docs(spark, texts + ["other words"] * 20)  # so that the long texts' words are neither rare nor common
    terms = fingerprints.lexicon(docs)
    made = fingerprints.fingerprint(docs.where("doc_id < 5"), terms, ["doc_id"]).withColumn("whole", F.col("doc_id"))
    own = made.where("doc_id = 0").select(F.struct("level", "hashes", "fine", "whole").alias("a"))
    found = own.join(made.where("doc_id > 0").select(F.struct("level", "hashes", "fine", "whole").alias("b")))
    got = found.select(fingerprints.likeness("a", "b").alias("x")).collect()
    assert len(got) == 4 and all(0.99 < r["x"] < 1 for r in got)


def test_unigram_scores_and_totals(spark):
    docs = _docs(spark).withColumn("held_out", F.col("doc_id") == 7)
    got = {r["doc_id"]: r for r in language_model.score_texts(docs).collect()}
    tokens = [[*(t or "").encode().lower().split(), b""] for t in TEXTS]
    counts = language_model.Counter(w for i, own in enumerate(tokens) if i != 7 for w in own)
    total, distinct = sum(counts.values()), len(counts)
    for i, own in enumerate(tokens):
        assert got[i]["n_tokens"] == len(own) and got[i]["train_tokens"] == total
        assert got[i]["n_known"] == sum(counts[w] > 0 for w in own)
        assert got[i]["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in own))
        assert got[i]["score"] < 0
    assert language_model.score_texts(docs.where("false")).count() == 0


def test_long_texts_alone_train_the_model(spark):
    random = np.random.default_rng(7)
    topics = ["a b c d e f g h".split(), "s t u v w x y z".split()]
    docs = _docs(spark, [" ".join(random.choice(topics[i % 2], 3000)) for i in range(6)]).withColumn("held_out", F.col("doc_id") > 3)
    for row in language_model.score_texts(docs).collect():
        assert row["score"] / row["n_tokens"] > -0.95  # 8 words a topic: -0.90; without topics: -1.20


def test_forward_and_backward_match_all_paths():
    random = np.random.default_rng(6)
    normal = lambda x: (x / x.sum(axis=-1, keepdims=True)).astype(np.float32)
    model = language_model.Markov(normal(random.random(3)), normal(random.random((3, 3))), normal(random.random((3, 4))).T)
    sequences = [random.integers(0, 4, n).astype(np.uint16) for n in (4, 1, 5)]
    batch = language_model.Batch(sequences)
    expected = np.zeros((4 + 3 + 1, 3))
    logs = []
    for own in sequences:
        paths = []
        for path in itertools.product(range(3), repeat=len(own)):
            chance = model.start[path[0]] * model.emit[own[0], path[0]]
            for a, b, word in zip(path, path[1:], own[1:]):
                chance *= model.move[a, b] * model.emit[word, b]
            paths.append((float(chance), path))
        total = sum(c for c, _ in paths)
        logs.append(math.log10(total))
        for chance, path in paths:
            expected[7, path[0]] += chance / total
            for t, state in enumerate(path):
                expected[own[t], state] += chance / total
                if t:
                    expected[4 + path[t - 1], state] += chance / total
    assert batch.log_likelihood(model) == pytest.approx(logs, abs=1e-4)
    for held in (1024, 1, 2, 3):  # steps in memory at a time make no difference
        assert batch.expected_counts(model, held) == pytest.approx(expected, abs=1e-3)


def test_shingles_depend_on_the_words_only():
    long_word = "x" * 5000
    alone, _, upper = shingles.shingle_sets(["a b c d e f", f"{long_word} y", " A  b\tC d e\nf"])
    assert (alone == upper).all() and len(alone) == 2
    assert [len(s) for s in shingles.shingle_sets(["", None, "a", "a b c d", "a " * 50])] == [0, 0, 1, 1, 1]


def _components(n, pairs):
    forest = signature_tree.Forest(n)
    for i, j in pairs:
        forest.join(i, j)
    return [min(j for j in range(n) if forest.root(j) == forest.root(i)) for i in range(n)]


def _near_copies(random, n):
    """Invented texts: originals, and copies that lost and gained some words."""
    texts = [[f"w{random.integers(400)}" for _ in range(random.integers(3, 120))] for _ in range(n // 5)]
    for _ in range(n - len(texts)):
        own = list(texts[random.integers(n // 5)])
        for _ in range(random.integers(0, 4)):
            own[random.integers(len(own))] = "new"
        texts.append(own)
    return [" ".join(t) for t in texts]


@pytest.mark.parametrize("chunk", [4000, 7])
def test_groups_match_all_pairs(spark, monkeypatch, chunk):
    monkeypatch.setattr(jaccard_join, "CHUNK", chunk)
    texts = [*_near_copies(np.random.default_rng(8), 120), "", None, "same few words", "Same FEW  words"]
    sets = shingles.shingle_sets(texts)
    n = len(texts)
    pairs = [(i, j) for i in range(n) for j in range(i) if len(sets[i]) and len(sets[j]) and signature_tree.links(sets[i], sets[j])]
    got = {r["doc_id"]: r for r in jaccard_join.join_by_shingles(_docs(spark, texts)).collect()}
    assert [got[i]["component_id"] for i in range(n)] == _components(n, pairs)
    assert [got[i]["n_shingles"] for i in range(n)] == [len(s) for s in sets]


def test_join_of_odd_tables(spark):
    docs = _docs(spark)
    assert jaccard_join.join_by_shingles(docs.where("false")).count() == 0
    got = jaccard_join.join_by_shingles(docs.union(docs)).collect()
    assert sorted(r["doc_id"] for r in got) == list(range(len(TEXTS)))
    assert next(r for r in got if r["doc_id"] == 8)["component_id"] == 7
