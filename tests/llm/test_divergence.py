"""Source divergence against a sum over all terms, in Python's whole numbers."""

import re
from collections import Counter

import numpy as np

from cinderlake.llm.divergence import source_divergence


def expected(rows, top):
    groups = {(lang or "", source or "") for _, lang, source in rows}
    seen, having = {g: Counter() for g in groups}, {lang: Counter() for lang, _ in groups}
    for text, lang, source in rows:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        seen[lang or "", source or ""].update(terms)
        having[lang or ""].update(set(terms))
    out = []
    for lang, docs in having.items():
        kept = [t for t, n in docs.items() if n >= 3]
        own = {source: seen[lang, source] for one, source in groups if one == lang}
        shares = {}
        for source, count in [*own.items(), (None, sum(own.values(), Counter()))]:
            total = sum(count[t] for t in kept) + len(kept)
            shares[source] = {t: 1 + 10 ** 9 * (count[t] + 1) // total for t in kept}
        gap = lambda p, q, t: (p[t] - q[t]) ** 2 // q[t]
        for source in own:
            p, q = shares[source], shares[None]
            parts = {"pair": [(-sum(gap(p, shares[o], t) for t in kept), o.encode()) for o in own if o != source],
                     "term": [(-gap(p, q, t), t.encode()) for t in kept if own[source][t] and p[t] > q[t]]}
            for part, values in parts.items():
                ranked = sorted(values)[:top if part == "term" else None]
                out += [(lang, source, part, item.decode(), -v, k + 1) for k, (v, item) in enumerate(ranked)]
    return sorted(out)


def test_divergence(spark):
    rng = np.random.default_rng(2)
    rows = [(None, None, None), ("", "en", "empty"), ("3 < 4", "xx", "a"), ("once", "xx", "b")]
    for k in range(120):  # a few frequent terms and many rare ones, over 64 in each language
        words = [f"w{chr(97 + n % 26)}{chr(97 + n // 26 % 26)}" for n in (rng.pareto(0.7, 60) * 3).astype(int)]
        rows.append((" ".join(words) + " Ünder_Éi, Same same's", ["en", "fr", None][k % 3], f"s{k % 5}"))
    rows += rows[-5:]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "text string, lang string, source string, n int, term string").repartition(3)
    assert sorted(tuple(r) for r in source_divergence(docs, top=20).collect()) == expected(rows, 20)
    assert source_divergence(docs.where("n > 1")).count() == 0
