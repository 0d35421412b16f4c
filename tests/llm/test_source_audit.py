"""Divergence of sources against a plain version with exact fractions."""

import re
from collections import Counter, defaultdict

import numpy as np

from cratedigger.llm import source_audit

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def plain_divergence(rows, least_docs, top_terms):
    counts, held, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        terms = Counter(term.translate(LOWER) for term in TERM.findall(text or ""))
        counts[lang or "", source or ""] += terms
        held[lang or ""].update(terms.keys())
        sources[lang or ""].add(source or "")
    out = []
    for lang, names in sources.items():
        kept = [term for term, n in held[lang].items() if n >= least_docs]

        def shares(count):
            total = sum(count[term] for term in kept) + 5 * len(kept)
            return {term: 1 + 10**9 * (count[term] + 5) // total for term in kept}

        whole = shares(sum((counts[lang, source] for source in names), Counter()))
        own = {source: shares(counts[lang, source]) for source in names}
        for source in names:
            pairs = [(-sum(abs(own[source][t] - own[other][t]) for t in kept), other.encode()) for other in names if other != source]
            terms = [(whole[t] - own[source][t], t.encode()) for t in kept if counts[lang, source][t] and own[source][t] > whole[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top_terms])):
                out += [(lang, source, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(items)]
    return Counter(out)


def found(docs, *limits):
    return Counter(tuple(row) for row in source_audit.source_divergence(docs, *limits).collect())


def test_divergence_matches_plain_version(spark, odd, monkeypatch):
    monkeypatch.setattr(source_audit, "MOST_ENTRIES", 5000)
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    rows = [(r.text, r.lang, r.source) for r in docs.collect()]
    assert found(docs) == plain_divergence(rows, 30, 50)
    assert found(docs, 2, 7) == plain_divergence(rows, 2, 7)


def test_divergence_of_odd_rows(docs, nothing):
    rows = [(r.text, r.lang, r.source) for r in docs.collect()]
    assert found(docs, 1, 50) == plain_divergence(rows, 1, 50)
    assert found(docs, 100, 50) == plain_divergence(rows, 100, 50)
    assert source_audit.source_divergence(nothing).count() == 0


def test_shares_are_exact_for_very_large_counts():
    part, whole = [7, 10**15 - 3, 123456789012345], 9 * 10**15 - 1
    assert source_audit.billionths(np.array(part), np.array(whole)).tolist() == [1 + 10**9 * n // whole for n in part]
