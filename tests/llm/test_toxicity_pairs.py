"""A label that depends on two terms together, while each of them alone says nothing."""

import numpy as np

from cinderlake.llm.toxicity import learn_toxicity, score_toxicity


def test_a_pair_is_learnt_whose_terms_are_each_uninformative(spark):
    rng = np.random.default_rng(0)
    rows = []
    for k, (one, two) in enumerate(rng.integers(0, 2, (2400, 2)).tolist()):
        words = [f"w{chr(97 + n // 20)}{chr(97 + n % 20)}" for n in rng.integers(0, 400, 30)] + ["kettle"] * one + ["marble"] * two
        rows.append((k, " ".join(rng.permutation(words)), int(one == two)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    machine = learn_toxicity(docs.where("doc_id < 2000"))
    found = {r.doc_id: r.predicted for r in score_toxicity(docs.where("doc_id >= 2000").drop("toxic"), machine).collect()}
    assert np.mean([found[k] == toxic for k, _, toxic in rows[2000:]]) >= 0.95
