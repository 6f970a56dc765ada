"""The stages of the corpus pipeline, one after the other, on small made-up documents."""

import os

import numpy as np
import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")
pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def test_stages(spark, tmp_path):
    rng = np.random.default_rng(7)
    prose = lambda n: " ".join(f"w{k}" for k in rng.integers(0, 300, n))
    texts = [prose(120) for _ in range(20)]
    passage = prose(60)
    texts += [texts[0], f"{texts[1]} more", f"{prose(80)} {passage}", f"{prose(80)}\n{passage}", "short", None, "one two " * 100]
    rows = [(k, t, "en", f"s{k % 3}", len(t or "")) for k, t in enumerate(texts)]
    rows += [rows[2], (None, prose(100), None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(k, 1, 0) for k in range(0, 20, 2)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:4]:
        before = docs
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        assert docs.columns == before.columns, name
        kept.append(sorted((r.doc_id if r.doc_id is not None else -1) for r in docs.collect()))
        if name == "repeated passages":
            own = {r.doc_id: r for r in docs.collect()}
            assert own[22].text == texts[22] and passage not in own[23].text and len(own[23].text) == own[23].n_chars
    assert kept[0] == sorted([*range(24), 2, -1])
    assert kept[1] == kept[2] == [-1, *range(20), 22, 23]
    assert set(kept[3]) <= set(kept[2])
    assert corpus_pipeline.run(spark, str(tmp_path)).where("length < 1").count() == 0
