"""The source audit against a plain count in Python, on made-up documents."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from filmlens.llm import source_audit

SCHEMA = "doc_id long, text string, lang string, source string, term string, n string"


def _share(n, total, terms):
    return 1 + 1_000_000_000 * (n + 2) // (total + 2 * terms)


def _difference(p, q):
    return (p - q) ** 2 // (p + q)


def _expected(rows, min_documents, top):
    counts, holders = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        found = ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t) for t in found]
        counts[lang or "", source or ""].update(found)
        holders[lang or ""].update(set(found))
    out = []
    for lang in {g[0] for g in counts}:
        kept = {t for t, n in holders[lang].items() if n >= min_documents}
        own = {s: {t: c[t] for t in kept} for (g, s), c in counts.items() if g == lang}
        everyone = {t: sum(c[t] for c in own.values()) for t in kept}
        shares = {s: {t: _share(n, sum(c.values()), len(kept)) for t, n in c.items()} for s, c in own.items()}
        whole = {t: _share(n, sum(everyone.values()), len(kept)) for t, n in everyone.items()}
        for s, p in shares.items():
            pairs = [(-sum(_difference(p[t], q[t]) for t in kept), o.encode()) for o, q in shares.items() if o != s]
            terms = [(-_difference(p[t], whole[t]), t.encode()) for t in kept if own[s][t] and p[t] > whole[t]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, s, part, item.decode(), -value, i) for i, (value, item) in enumerate(ranked, 1)]
    return sorted(out)


def _rows():
    random = np.random.default_rng(5)
    words = [f"{a}{b}" for a in "abcdefgh" for b in ("x", "Ö", "é漢", "zz")]
    rows = []
    for i in range(150):
        weights = np.roll(np.arange(1.0, len(words) + 1) ** 2, 5 * (i % 4))
        text = " ".join(random.choice(words, random.integers(1, 40), p=weights / weights.sum()))
        rows.append((i, text.upper() if i % 7 == 0 else text, "en" if i % 3 else "de", f"s{i % 4}", "x", "y"))
    rows += [(200, None, "en", "quiet", None, None), (201, "", None, None, None, None), (202, "12 34 _ !", "fr", "s1", None, None)]
    return rows + [(203, "ax3bx\x00Cx", None, "s2", None, None), (204, "ax " * 3000, "fr", "s0", None, None)] * 2


@pytest.mark.parametrize(("min_documents", "top"), [(10, 10), (1, 2), (1000, 3)])
def test_audit_matches_a_plain_count(spark, min_documents, top):
    rows = _rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = sorted(map(tuple, source_audit.audit(docs, min_documents, top).collect()))
    assert got == _expected(rows, min_documents, top)


def test_no_documents(spark):
    assert source_audit.audit(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_skyband_keeps_what_few_others_dominate():
    random = np.random.default_rng(6)
    counts, everyone, spelling = random.integers(0, 40, 1500), random.integers(0, 40, 1500), random.permutation(1500)
    above = (counts >= counts[:, None]) & (everyone <= everyone[:, None]) & (spelling < spelling[:, None])
    assert sorted(source_audit.skyband(counts, everyone, spelling, 4)) == np.flatnonzero(above.sum(axis=1) < 4).tolist()


def test_shares_are_exact_for_large_counts():
    n, total = np.array([0, 7, 10**12]), np.array([10**12 + 7] * 3)
    assert source_audit.scaled_share(n, total, 5).tolist() == [_share(x, 10**12 + 7, 5) for x in n.tolist()]


def test_long_texts_come_in_blocks(monkeypatch):
    text = " ".join(t for _, t, *_ in _rows() if t)
    whole = list(source_audit.terms_of(text))
    monkeypatch.setattr(source_audit, "TEXT_BLOCK", 50)
    blocks = list(source_audit.terms_of(text))
    assert len(whole) == 1 and len(blocks) > 100 and sum(blocks, []) == whole[0]
