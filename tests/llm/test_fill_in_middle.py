"""Fill-in-the-middle texts: cuts against plain slicing, and the exact way back."""

import hashlib

import numpy as np
from pyspark.sql import functions as F

from cinderlake.llm.fill_in_middle import SkipList, fill_in_middle, restored

TEXTS = [None, "", "a", "é", "漢字 🙂 mixed é text", "has <P> inside", "<M>", "<<P", "> <S", " \n\t", "same", "same",
         "word " * 9000 + "漢🙂" * 3000] + [f"text {k} é 🙂 " * (k % 7 + 1) for k in range(150)]


def expected(doc, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{doc}".encode()).hexdigest()
    one, two, three, four = (int(digest[k:k + 8], 16) for k in (0, 8, 16, 24))
    if not text or three % 100 >= 90 or any(mark in text for mark in ("<P>", "<S>", "<M>")):
        return len(text), "plain", None, None, text
    a, b = sorted((one % (len(text) + 1), two % (len(text) + 1)))
    if four % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return len(text), "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def turned(docs, **how):
    return fill_in_middle(docs, **how).withColumn("back", restored(F.col("output"), F.col("form")))


def test_cuts_and_way_back(spark):
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in enumerate(TEXTS)], "doc_id long, text string, output string, n int").repartition(3)
    found = {r.doc_id: r for r in turned(docs).collect()}
    for k, text in enumerate(TEXTS):
        r = found[k]
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == expected(k, text)
        assert r.back == (text or "")
    assert {r.form for r in found.values()} == {"plain", "psm", "spm"}
    assert fill_in_middle(docs.where("doc_id < 0")).count() == 0


def test_cuts_between_words(spark):
    text = "  one two\nthree  four five six"
    docs = spark.createDataFrame([(k, text) for k in range(40)] + [(None, text)], "doc_id long, text string")
    starts = {0, 2, 6, 10, 17, 22, 27, len(text)}
    for r in turned(docs, words=True, plain=0).collect():
        assert r.n == 7 and r.back == text
        assert r.prefix_chars in starts and r.prefix_chars + r.middle_chars in starts


def test_skip_list_finds_every_rank():
    text = "aé漢🙂 b" * 60
    units = SkipList(np.frombuffer(text.encode(), np.uint8), fan=4)
    for rank in range(len(text) + 1):
        assert units.find(rank) == (len(text[:rank].encode()), rank)
