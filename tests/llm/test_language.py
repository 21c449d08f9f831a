import os

import numpy as np

from tally.llm.language import gradients, identify_languages, new_network, probabilities, weights


def test_gradients_match_differences():
    rng = np.random.default_rng(3)
    net = new_network(3, hidden=4)
    net = net._replace(table=[t.astype(float) for t in net.table], recurrent=[t.astype(float) for t in net.recurrent], output=net.output.astype(float), bias=net.bias.astype(float))
    steps, labels = rng.integers(97, 100, (6, 5)).astype(np.uint8), rng.integers(0, 3, 5)
    loss = lambda: -np.log(probabilities(net, steps)[0][:, np.arange(5), labels]).mean()
    for weight, slope in zip(weights(net), gradients(net, steps, labels)):
        for _ in range(4):
            at = tuple(rng.integers(0, n) for n in weight.shape)
            at = (98, *at[1:]) if weight.shape[0] == 256 else at
            value = weight[at]
            weight[at] = value + 1e-5
            high = loss()
            weight[at] = value - 1e-5
            assert abs((high - loss()) / 2e-5 - slope[at]) < 1e-6
            weight[at] = value


def test_held_out_accuracy_and_odd_rows(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "odd", "documents.parquet"))
    got = identify_languages(docs).join(docs.select("doc_id", "lang", "text"), "doc_id").collect()
    known = [r for r in got if r.held_out and r.lang and r.lang_pred != "und"]
    assert np.mean([r.lang == r.lang_pred for r in known]) > 0.97
    assert all(0 <= r.score <= 1 for r in got) and all(r.lang_pred == "und" for r in got if not r.text)
    odd = spark.createDataFrame([(1, None, "en"), (2, " 12 ", "en"), (None, "é", None)], "doc_id bigint, text string, lang string")
    assert {r.lang_pred for r in identify_languages(odd).collect()} == {"und"}
    assert identify_languages(odd.limit(0)).count() == 0
