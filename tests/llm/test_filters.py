"""Quality rules, quality classifier, language identification and mixing on small made-up rows."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from filmlens.llm import languages, mixing, quality_classifier, quality_rules

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score string, kept string"
ENGLISH = "the cat and the dog went to the river with that old man who was there".split()
GERMAN = "der hund und die katze gingen mit dem alten mann zum fluss weil es nicht regnete".split()


def _text(words, n, seed):
    random = np.random.default_rng(seed)
    return " ".join(random.choice(words, n)) + "."


def _docs(spark):
    """Invented documents; the odd rows are null, empty, white space, symbols, repeated or long."""
    rows = [(i, _text(ENGLISH if i % 2 else GERMAN, 80, i), "en" if i % 2 else "de", f"s{i % 3}") for i in range(60)]
    rows += [(100, None, "en", "s1"), (101, "", None, None), (102, " \n\t ", "de", "s2"), (103, "12 34 !!", "en", None)]
    rows += [(104, "one two three four " * 50, "en", "s1"), (105, _text(ENGLISH, 60_000, 5), "en", "s0")]
    rows += [(106, "a b\n\n a b\nline\nline\n" * 3 + "#$% <|> éあ", "en", "s0")] * 2
    return spark.createDataFrame([(*r, None, "x", "y") for r in rows], DOCS)


def _measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered))


def test_measures_match_a_plain_count(spark):
    docs = _docs(spark)
    got = quality_rules.judge(docs).collect()
    want = sorted((r["doc_id"], *_measures(r["text"])) for r in docs.collect())
    assert sorted((r["doc_id"], *(r[m] for m in quality_rules.MEASURES)) for r in got) == want
    kept = {r["doc_id"]: r["kept"] for r in got}
    assert all(kept[i] for i in range(60) if not next(r["base_failed"] for r in got if r["doc_id"] == i))
    assert not kept[100] and not kept[101] and not kept[104]


def test_a_hosts_record_decides_about_style(spark):
    clean = " ".join(f"word{i}" for i in range(90))
    marked = " ".join(f"word{i} #" for i in range(90))
    rows = [(i, clean, "tidy") for i in range(400)] + [(1000, marked, "tidy")]
    rows += [(2000 + i, marked if i % 10 else clean, "messy") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r["doc_id"]: r["kept"] for r in quality_rules.judge(docs).collect()}
    assert kept[0] and kept[1000]  # a rare failure at a trusted host
    assert not kept[2000] and not kept[2001]  # a blocked host loses clean documents too


@pytest.mark.parametrize("empty", [True, False])
def test_empty_tables(spark, empty):
    docs = _docs(spark).where("false") if empty else _docs(spark).withColumn("lang", F.lit(None).cast("string"))
    n = docs.count()
    assert quality_rules.judge(docs).count() == n
    found = languages.identify(docs, languages.fit(docs)).collect()
    assert len(found) == n and {r["lang_pred"] for r in found} <= {"und"}
    assert all(r["rate"] == 1.0 for r in mixing.mix(docs, docs, "lang").collect())
    model = quality_classifier.fit(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert all(r["quality_score"] == 0.5 for r in quality_classifier.score(docs, model).collect())


def test_languages_of_unseen_texts(spark):
    docs = _docs(spark)
    model = languages.fit(docs.where("doc_id < 40"))
    found = {r["doc_id"]: r for r in languages.identify(docs, model).collect()}
    assert all(found[i]["lang_pred"] == ("en" if i % 2 else "de") for i in range(60))
    assert {found[i]["lang_pred"] for i in (100, 101, 102, 103)} == {"und"}
    assert found[105]["lang_pred"] == "en" and all(0 <= r["score"] <= 1 for r in found.values())
    other = spark.createDataFrame([(1, "вода и огонь " * 9)], "doc_id long, text string")
    assert languages.identify(other, model).first()["rejected"]


def test_rates_meet_the_targets(spark):
    docs = _docs(spark)
    mixed = mixing.mix(docs, docs, "lang", {"en": 0.25, "de": 0.75})
    assert mixed.count() == docs.count() and mixed.where("rate < 0").isEmpty()
    tokens = [mixed.agg(F.sum(F.col("rate") * F.col("tokens") * F.col("posterior")[k])).first()[0] for k in range(2)]
    assert tokens[0] / sum(tokens) == pytest.approx(0.75, abs=0.001)
    assert sum(tokens) == pytest.approx(mixed.agg(F.sum("tokens")).first()[0], rel=0.001)
    left = mixing.thin(docs, docs, "lang", 1.0)
    assert left.count() == docs.count() and set(left.columns) == set(docs.columns)


def test_attention_finds_the_bad_passage():
    random = np.random.default_rng(3)
    texts, labels = [], []
    for i in range(240):
        passages = [_text(ENGLISH, 100, random.integers(1 << 30)) for _ in range(5)]
        if i % 3 == 0:
            passages[random.integers(5)] = "BUY!! $$$ NOW!! " * 32
        texts.append(" ".join(passages))
        labels.append(float(i % 3 > 0))
    encoded = [quality_classifier.encode_passages([t])[0] for t in texts]
    model = quality_classifier.train(encoded[:160], np.array(labels[:160]))
    passages, sizes = quality_classifier.encode_passages(texts[160:])
    scores = quality_classifier._forward(model, passages, sizes)["score"]
    assert ((scores >= 0.5) == (np.array(labels[160:]) == 1)).mean() > 0.95


def test_attention_gradients_match_differences():
    random = np.random.default_rng(4)
    bags = [random.normal(size=(n, quality_classifier.FEATURES)) * 0.1 for n in (1, 3, 2)]
    passages, sizes, labels = np.concatenate(bags), np.array([1, 3, 2]), np.array([1.0, 0.0, 1.0])
    hidden = quality_classifier.HIDDEN
    shapes = {"encode": (quality_classifier.FEATURES, hidden), "encode_bias": (hidden,), "signal": (hidden, hidden)}
    shapes |= {"gate": (hidden, hidden), "attend": (hidden,), "judge": (hidden,), "judge_bias": ()}
    model = {k: np.asarray(random.normal(0, 0.5, s)) for k, s in shapes.items()}

    def loss():
        p = quality_classifier._forward(model, passages, sizes)["score"]
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    slopes = quality_classifier._gradients(model, passages, sizes, labels)
    for name, part in model.items():
        at = tuple(random.integers(n) for n in part.shape)
        kept = float(part[at])
        part[at] = kept + 1e-5
        above = loss()
        part[at] = kept - 1e-5
        below = loss()
        part[at] = kept
        assert np.asarray(slopes[name])[at] == pytest.approx((above - below) / 2e-5, abs=1e-6)


def test_all_passages_of_a_learned_document_count(spark):
    texts = [_text(ENGLISH, 4000, i) + (" $$$!! 123" * 50 if i % 2 else "") for i in range(12)]
    docs = [(i, t) for i, t in enumerate(texts)]
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(12)], "doc_id long, quality int")
    model = quality_classifier.fit(spark.createDataFrame(docs, "doc_id long, text string"), labels)
    docs[3] = (3, texts[3][:-10] + "0" * 10)  # the last passage of a long text
    other = quality_classifier.fit(spark.createDataFrame(docs, "doc_id long, text string"), labels)
    assert not np.allclose(model["encode"], other["encode"], atol=1e-7)


def test_passages_in_blocks_are_the_same(monkeypatch):
    texts = [_text(ENGLISH, 3000, 1), None, "x", "é" * 700]
    whole = quality_classifier.encode_passages(texts)
    monkeypatch.setattr(quality_classifier, "AT_ONCE", 2)
    blocks = quality_classifier.encode_passages(texts)
    assert np.array_equal(whole[0], blocks[0]) and np.array_equal(whole[1], blocks[1])


def test_thinning_judges_rows_and_spares_rare_domains(spark):
    rows = [(None if i % 3 else i % 10, _text(ENGLISH, 80, i), "en", i) for i in range(300)]
    rows += [(1, _text(GERMAN, 80, 1000 + i), "de", i) for i in range(60)] + [(7, "вода и огонь " * 30, "ru", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, row long")
    left = mixing.thin(docs, docs, "lang", 0.5)
    assert left.columns == docs.columns
    kept = {r["lang"]: r["count"] for r in left.groupBy("lang").count().collect()}
    assert kept["ru"] == 1 and kept["de"] == 60 and 100 < kept["en"] < 260
    assert 0 < left.where("doc_id is null").count() < 200  # some rows without an id went, not all
    assert sorted(left.collect(), key=str) == sorted(mixing.thin(docs, docs, "lang", 0.5).collect(), key=str)


def test_pipeline_moves_languages_towards_equal_shares(spark):
    rows = [(i, _text(ENGLISH, 80, i), "en") for i in range(300)] + [(1000 + i, _text(GERMAN, 80, 1000 + i), "de") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r["lang"]: r["count"] for r in corpus_pipeline.mix_languages(spark, docs, "").groupBy("lang").count().collect()}
    assert kept["de"] == 60 and 200 < kept["en"] < 270
