"""Fingerprint components against a comparison of all pairs, on small made-up texts."""

import re

import numpy as np
import pytest
import xxhash

from cinderlake.llm.fingerprints import _flips, anchors, close_pairs, fingerprint_components


def fingerprint(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(ids, prints):
    """Smallest id reachable from each one, by comparing all pairs."""
    found = {}
    for k in np.argsort(ids):
        reach = [k] if k not in found else []
        while reach:
            at = reach.pop()
            found[at] = found.get(at, ids[k])
            reach += [o for o in range(len(ids)) if o not in found and int(prints[at] ^ prints[o]).bit_count() <= 3]
    return [found[k] for k in range(len(ids))]


def made_up_texts():
    rng = np.random.default_rng(3)
    word = lambda: f"w{rng.integers(500)}"
    long = [word() for _ in range(600)]
    texts = [None, "", " \n\t", "a", "A", "One two", "one TWO", "É é 漢字", "É É 漢字", "one two three " * 2000, "q" * 5000]
    texts += [" ".join(word() for _ in range(n)) for n in rng.integers(1, 80, 30)]
    for changes in [0, 1, 1, 2, 2, 3, 4, 5, 6, 8] * 6:  # near copies, in chains and apart
        own = list(long)
        for k in rng.integers(0, len(own), changes):
            own[k] = word()
        texts.append(" ".join(own))
    return texts


def test_golay_words_cover_every_half_once():
    first, flips, _ = _flips(0)
    assert len(flips) == 1 << 11 and (np.diff(first) == 1).all()


def test_fingerprints_three_bits_apart_share_an_anchor():
    rng = np.random.default_rng(1)
    one = rng.integers(0, 1 << 64, 500, dtype=np.uint64)
    two = one.copy()
    for _ in range(3):
        two ^= np.uint64(1) << rng.integers(0, 64, 500).astype(np.uint64)
    near = [set(zip(*(x.tolist() for x in anchors(side, 2)))) for side in (one, two)]
    assert {k for k, _ in near[0] & near[1]} == set(range(500))


def test_dense_groups_give_few_links():
    prints = np.arange(256, dtype=np.uint64)
    one, two = close_pairs(np.zeros(256, np.int64), prints, 3, most=1000)
    assert len(one) == 255 and len(close_pairs(np.arange(256), prints, 3)[0]) == 0


@pytest.mark.parametrize("together", [20_000, 4])
def test_components(spark, together):
    texts = made_up_texts()
    ids = [7 * k % 1009 for k in range(len(texts))]
    rows = [(i, t, "x", 1, 2) for i, t in zip(ids, texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, bits string, anchor int, component_id int").repartition(3)
    found = {r.doc_id: r for r in fingerprint_components(docs, together=together).collect()}
    prints = [fingerprint(t) for t in texts]
    assert [found[i].fingerprint for i in ids] == [f"{p:016x}" for p in prints]
    assert [found[i].component_id for i in ids] == components(ids, prints)


def test_repeated_rows_rows_without_id_and_no_rows(spark):
    rows = [(4, "a b c d"), (4, "a b c d"), (None, "a b c d"), (None, "only here"), (2, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.component_id or 0) for r in fingerprint_components(docs).collect())
    assert found == [(0, 0), (0, 4), (2, 2), (4, 4), (4, 4)]
    assert fingerprint_components(docs.where("doc_id < 0")).count() == 0
