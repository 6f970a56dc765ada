"""Corpus operators against brute-force versions on small made-up texts."""

import hashlib
import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinderlake.llm.language import identify_languages, learn_languages
from cinderlake.llm.mixing import mix_sources, repetition_rates
from cinderlake.llm.near_duplicates import near_duplicate_groups, shingles, similar_pairs, similarity
from cinderlake.llm.nearest import top_inner_products
from cinderlake.llm.packing import pack_documents
from cinderlake.llm.quality import judge_quality, ngram_log_ratios
from cinderlake.llm.repeated_bytes import remove_repeated_bytes
from cinderlake.llm.repeated_words import remove_repeated_words
from cinderlake.llm.token_counts import count_tokens
from cinderlake.llm.tokens import PrefixCounter, tokenizer_path
from cinderlake.llm.toxicity import learn_toxicity, score_toxicity

WORD = re.compile("[^\x20\x09-\x0d]+")
needs_tokenizer = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def prose(rng, n, words=400):
    return " ".join(f"w{k}" for k in rng.integers(0, words, n))


def made_up_texts():
    """Copies, near copies, shared passages, and odd rows."""
    rng = np.random.default_rng(5)
    shared, long = prose(rng, 60), prose(rng, 300)
    texts = [prose(rng, int(n)) for n in rng.integers(1, 200, 20)]
    texts += [texts[3], texts[3] + " ", shared + "\n" + texts[5], texts[6] + " " + shared + " " + shared, long]
    for _ in range(25):  # copies of one text with different words changed
        own = long.split(" ")
        for k in rng.integers(0, len(own), 9):
            own[k] = f"x{rng.integers(1 << 30)}"
        texts.append(" ".join(own))
    return texts + [None, "", " \n\t", "a", "ü é 漢字 <|endoftext|> x", "same same " * 300, "q" * 5000, prose(rng, 5000)]


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with columns whose names the operators use themselves."""
    rows = [(k, t, "s", 1, 2, 3) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, windows string, key int, row int, score int").repartition(3).cache()


@pytest.fixture(scope="module")
def no_docs(docs):
    return docs.where("doc_id < 0")


def by_id(frame):
    return {r["doc_id"]: r for r in frame.collect()}


def test_repeated_words(docs, no_docs, texts):
    seen, gone = set(), {}
    for k, text in enumerate(texts):
        words = WORD.findall(text or "")
        gone[k] = set()
        for at in range(len(words) - 19):
            window = tuple(words[at:at + 20])
            if window in seen:
                gone[k].update(range(at, at + 20))
            seen.add(window)
    found = by_id(remove_repeated_words(docs, carry=("key",)))
    assert len(found) == len(texts) and any(gone.values())
    for k, text in enumerate(texts):
        words = WORD.findall(text or "")
        kept = " ".join(w for at, w in enumerate(words) if at not in gone[k])
        row = found[k]
        assert (row.n_words, row.n_removed, row.key) == (len(words), len(gone[k]), 1)
        assert row.kept_sha256 == hashlib.sha256(kept.encode()).hexdigest()
        assert WORD.findall(row.kept_text) == WORD.findall(kept) and (gone[k] or row.kept_text == (text or ""))
    assert remove_repeated_words(no_docs).count() == 0


def test_crowded_passages_are_counted_apart(spark):
    """One passage with hundreds of different surroundings, with the limit lowered."""
    from cinderlake.llm import repeats

    rng = np.random.default_rng(1)
    passage = prose(rng, 30)
    rows = [(k, f"{prose(rng, 30, 10 ** 6)} {passage} {prose(rng, 30, 10 ** 6)}") for k in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    plain = repeats.repeated_windows
    small = lambda *a, **k: plain(*a, **k, crowd=5)
    for module in ("repeated_words",):
        module = __import__(f"cinderlake.llm.{module}", fromlist=["x"])
        module.repeated_windows = small
        try:
            found = by_id(module.remove_repeated_words(docs))
        finally:
            module.repeated_windows = plain
    assert [found[k].n_removed for k in range(40)] == [0] + [30] * 39


def test_repeated_bytes(docs, no_docs, texts):
    raw = [(t or "").encode() for t in texts]
    places = {}
    for k, text in enumerate(raw):
        for at in range(len(text) - 199):
            places.setdefault(text[at:at + 200], []).append((k, at))
    gone = [np.zeros(len(t), bool) for t in raw]
    for found in places.values():
        if len(found) > 1:
            for k, at in found:
                gone[k][at:at + 200] = True
    found = by_id(remove_repeated_bytes(docs))
    for k, text in enumerate(raw):
        kept = np.frombuffer(text, np.uint8)[~gone[k]].tobytes()
        spans = int(np.diff(np.concatenate(([0], gone[k].astype(int)))).clip(0).sum())
        assert (found[k].n_bytes, found[k].n_removed, found[k].n_spans) == (len(text), int(gone[k].sum()), spans)
        assert found[k].kept_sha256 == hashlib.sha256(kept).hexdigest()
    assert remove_repeated_bytes(no_docs).count() == 0


def brute_force_groups(texts):
    sets = [shingles(np.frombuffer((t or "").encode(), np.uint8)) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for k in range(i):
            if len(sets[i]) and len(sets[k]) and similarity(sets[i], sets[k]) >= 0.8:
                low, high = sorted((group[i], group[k]))
                group = [low if g == high else g for g in group]
    return group


@pytest.mark.parametrize("most_together", [1000, 8])
def test_near_duplicates(docs, no_docs, texts, most_together):
    found = by_id(near_duplicate_groups(docs, most_together=most_together))
    assert [found[k].group_id for k in range(len(texts))] == brute_force_groups(texts)
    assert near_duplicate_groups(no_docs).count() == 0


def test_similar_pairs_by_matrix():
    rng = np.random.default_rng(1)
    sets = [rng.integers(0, 12, rng.integers(1, 15)).astype("<u4") for _ in range(40)]
    found = similar_pairs(sets, 0.5, width=7)
    assert all(found[i, k] == (similarity(a, b) >= 0.5) for i, a in enumerate(sets) for k, b in enumerate(sets))


def test_nearest_vectors(spark):
    rng = np.random.default_rng(0)
    rows = [(k, [float(x) for x in rng.normal(size=8)]) for k in range(300)]
    rows[7] = (7, rows[6][1])
    odd = [(301, None), (302, [1.0, None] + [0.0] * 6), (303, [float("nan")] * 8), (304, [float("inf")] * 8), (400, [1.0, 2.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in top_inner_products(table, "vec_id % 100 = 0").collect()}
    whole = np.floor(1024 * np.array([v for _, v in rows])).astype(np.int64)
    expected = {}
    for q in (0, 100, 200):
        order = sorted((-int(s), k) for k, s in enumerate(whole @ whole[q]) if k != q)[:10]
        expected |= {(q, n): (k, -s) for n, (s, k) in enumerate(order, 1)}
    assert found == expected
    assert top_inner_products(table.where("vec_id < 0"), "vec_id % 100 = 0").count() == 0


def test_mixing(spark, no_docs):
    rows = [(k, "large" if k % 10 else "small", "x" * 50) for k in range(20_000)] + [(-1, None, "y"), (-2, "empty", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    weights = spark.createDataFrame([("large", 1.0), ("small", 1.0)], "source string, weight double")
    counts = {r.source: r["count"] for r in mix_sources(docs, weights).groupBy("source").count().collect()}
    assert counts.keys() == {"large", "small"} and all(abs(n - 10_000) < 500 for n in counts.values())
    again = mix_sources(docs.repartition(7), weights)
    assert again.exceptAll(mix_sources(docs, weights)).isEmpty()
    spread = mix_sources(docs, weights).where("source = 'small'").groupBy("doc_id").agg(F.count("*").alias("n")).agg(F.variance("n")).first()[0]
    assert 3 < spread < 6  # Poisson with mean 5, without its zeros
    assert mix_sources(no_docs.withColumn("source", F.lit("a"))).count() == 0
    assert repetition_rates(docs).where("source IS NULL").count() == 1


def test_quality_rules(docs, no_docs, texts):
    trusted = docs.where("doc_id < 10").select("doc_id")
    found = by_id(judge_quality(docs, trusted, carry=("key",)))
    for k, text in enumerate(texts):
        words = WORD.findall(text or "")
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        windows = [tuple(words[a:a + 3]) for a in range(len(words) - 2)]
        repeats = {a + b for a, w in enumerate(windows) if windows.count(w) > 1 for b in range(3)} if len(words) < 1000 else None
        row = found[k]
        assert (row.n_words, row.word_chars, row.n_dup_lines) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)))
        assert row.n_symbols == len(re.findall("[#*$%&|<>]", text or ""))
        if repeats is not None:
            assert row.n_repeat_words == len(repeats)
            assert row.base_failed == (len(words) < 50 or 100 * len(repeats) > 50 * len(words))
        assert not (row.base_failed and row.kept)
    assert judge_quality(no_docs, trusted).count() == 0
    assert by_id(judge_quality(docs, trusted.limit(0)))[0].score == 0


def test_quality_prefers_text_like_the_trusted_one(spark):
    rng = np.random.default_rng(2)
    rows = [(k, prose(rng, 100, 200) if k % 2 else prose(rng, 100, 200).replace("w", "junk")) for k in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = by_id(judge_quality(docs, docs.where("doc_id % 2 = 1 AND doc_id < 100").select("doc_id")))
    assert all(found[k].kept == bool(k % 2) for k in range(100, 200))


def test_every_trusted_document_counts(spark):
    docs = spark.range(25_000).selectExpr("id AS doc_id", "concat('w', id) AS text")
    assert set(ngram_log_ratios(docs, docs).first().ratios) == {0.0}  # trusted and corpus counts are the same


@needs_tokenizer
def test_token_counts_and_packing(docs, no_docs, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for t in texts]
    counts = by_id(count_tokens(docs, limit=100))
    for k, text in enumerate(texts):
        assert (counts[k].n_tokens, counts[k].over_limit) == (len(ids[k]) - 1, len(ids[k]) > 101)
        assert len(tokenizer.encode((text or "")[:counts[k].fit_chars], add_special_tokens=False).ids) <= 100
    pieces = pack_documents(docs).collect()
    for k, own in enumerate(ids):
        at = 0
        for p in sorted((p for p in pieces if p.doc_id == k), key=lambda p: p.start):
            assert (p.start, p.doc_tokens) == (at, len(own))
            at += p.length
            assert zlib.crc32(np.array(own[p.start:at], "<u4").tobytes()) == p.ids_crc32
        assert at == len(own)
    sequences = {}
    for p in sorted(pieces, key=lambda p: p.offset):
        assert p.offset == sequences.get(p.sequence_id, 0)
        sequences[p.sequence_id] = p.offset + p.length
    assert all(n <= 2048 and n & (n - 1) == 0 for n in sequences.values())
    assert count_tokens(no_docs).count() == pack_documents(no_docs).count() == 0


@needs_tokenizer
def test_longest_prefix_inside_unspaced_text(monkeypatch):
    """The texts are made up: tabs, contractions, special tokens, marks that join letters, and long stretches."""
    counter = PrefixCounter(tokenizer_path())
    size = lambda text: len(counter.tokenizer.encode(text, add_special_tokens=False).ids)
    short = ["x\t'rex!'re\u0301", "a<|endoftext|>b<|endoftext|>", "\u1112\u1161\u11ab\u1100e\u0323\u0301x", "\u6f22\u5b57\u3002\u0130\t\tInternational"]
    for text in [*short, "a" + "\t" * 500 + "b\tc"]:
        sizes = [size(text[:end]) for end in range(len(text) + 1)]
        for limit in range(sizes[-1] + 1):
            assert counter.longest_prefix(text, limit) == max(end for end, n in enumerate(sizes) if n <= limit)
    rng = np.random.default_rng(4)
    long = "".join(map(chr, rng.integers(0x4E00, 0x9FA0, 6000)))
    for text in (long, "\u3002".join(long[k:k + 20] for k in range(0, 6000, 20)), "\t".join(f"x{k}" for k in range(3000))):
        counts, recounts = counter.counts(text), []
        monkeypatch.setattr(counter, "word_count", recounts.append)
        end = counter.longest_prefix(text, 2048, counts)
        monkeypatch.undo()
        assert size(text[:end]) <= 2048 < min(size(text[:end + more]) for more in range(1, 20))
        assert not recounts and max(map(len, [*counter.known, *counter.pieces])) <= counter.KEPT


def test_languages(spark, no_docs):
    """Two made-up languages with their own letters and endings."""
    rng = np.random.default_rng(3)
    speak = lambda ends: " ".join("".join(rng.choice(list("abcdefgh"), 3)) + str(rng.choice(ends)) for _ in range(80))
    rows = [(k, speak(["ung", "keit"]) if k % 2 else speak(["tion", "ly"]), "one" if k % 2 else "two") for k in range(200)]
    odd = [(900, None, "one"), (901, "123 !", "two"), (902, "", None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    found = by_id(identify_languages(docs, learn_languages(docs.where("doc_id < 100"))))
    right = [found[k].lang_pred == lang for k, _, lang in rows[100:]]
    assert np.mean(right) > 0.95 and all(0 <= r.score <= 1 for r in found.values())
    assert all(found[k].lang_pred == "und" for k in (900, 901, 902))
    assert learn_languages(docs.where("doc_id >= 900")) is None
    assert set(identify_languages(docs, None).toPandas().lang_pred) == {"und"}


def test_toxicity_learns_pairs_of_terms(spark):
    """Made-up labels: toxic only if an insult stands beside the mention of a group."""
    rng = np.random.default_rng(4)
    rows = []
    for k in range(1200):
        insult, group = k % 2, k // 2 % 2
        words = prose(rng, 20, 50).translate(str.maketrans("0123456789", "abcdefghij"))
        rows.append((k, " ".join([words, "fool" * insult, "folk" * group]), insult & group))
    docs = spark.createDataFrame([*rows, (9000, None, 1), (9001, "", 0)], "doc_id long, text string, toxic int")
    found = by_id(score_toxicity(docs, learn_toxicity(docs.where("doc_id < 900"))))
    assert np.mean([found[k].predicted == toxic for k, _, toxic in rows[900:]]) > 0.95
    assert found[9000].score == found[9001].score and 0 <= found[9000].score < 0.5
    same = by_id(score_toxicity(docs, learn_toxicity(docs.where("toxic = 0"))))
    assert len({r.score for r in same.values()}) == 1
