"""Quality and toxicity models: held-out accuracy on the labelled documents, and odd texts."""

import numpy as np
from pyspark.sql import functions as F

from onramp.llm import jobs, quality
from onramp.llm.toxicity import terms, toxicity_scores, train
from onramp.llm.training import labelled_sample

SCHEMA = "doc_id long, text string, score double"


def held_out_accuracy(spark, scores, folder: str, label: str) -> float:
    labels = jobs.table(spark, folder, "labels")
    return scores.where("held_out").join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0]


def test_quality_on_held_out_documents(spark, sf001):
    scores = jobs.document_quality(spark, sf001)
    assert scores.count() == jobs.table(spark, sf001, "documents").count()
    assert held_out_accuracy(spark, scores, sf001, "quality") > 0.95


def test_toxicity_on_held_out_documents(spark, data_root):
    folder = str(data_root / "sf0.1")
    assert held_out_accuracy(spark, jobs.document_toxicity(spark, folder), folder, "toxic") > 0.97


def test_pairs_of_terms_count_beyond_single_terms():
    # Made-up rule: either word alone is harmless, both together are not.
    texts, labels = [], []
    for i in range(1200):
        a, b = i % 2, i // 2 % 3 == 0
        texts.append(" ".join(["crowd"] * a + ["remark"] * b + [f"filler{i % 37}"]).encode())
        labels.append(a and b)
    machine = train(texts, np.array(labels, np.float32))
    probe = [b"crowd remark", b"crowd", b"remark", b"nothing"]
    scores = machine.score(np.frombuffer(b"".join(probe), np.uint8), np.cumsum([0, *map(len, probe)]))
    assert (scores >= 0.5).tolist() == [True, False, False, False]


def test_a_term_that_is_neutral_by_itself_counts_next_to_others():
    # Made-up rule: "remark" is harmful only next to "crowd", "slander" only without it, so "crowd" alone tells nothing.
    texts, labels = [], []
    for i in range(2400):
        crowd, other = i % 2, ["remark", "slander", "", ""][i // 2 % 4]
        texts.append(" ".join(["crowd"] * crowd + [other, f"filler{i % 37}"]).encode())
        labels.append(other == ("remark" if crowd else "slander"))
    machine = train(texts, np.array(labels, np.float32))
    scores = machine.score(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]))
    assert ((scores >= 0.5) == labels).all()


def test_two_terms_that_are_both_neutral_by_themselves_count_together():
    # Made-up rule: one word alone is harmful, both together are not, so neither tells anything by itself. Other texts are of both kinds.
    texts, labels = [], []
    for i in range(2400):
        crowd, remark = i % 2, i // 2 % 2
        texts.append(" ".join(["crowd"] * crowd + ["remark"] * remark + [f"filler{i % 37}"]).encode())
        labels.append(crowd != remark if crowd or remark else i // 4 % 2 == 1)
    machine = train(texts, np.array(labels, np.float32))
    probe = [b"crowd", b"remark", b"crowd remark"]
    scores = machine.score(np.frombuffer(b"".join(probe), np.uint8), np.cumsum([0, *map(len, probe)]))
    assert (scores >= 0.5).tolist() == [True, True, False]


def test_sums_over_pairs_equal_a_loop_over_all_pairs():
    rng = np.random.default_rng(5)
    machine = train([], np.zeros(0, np.float32))
    machine.weights[:] = rng.normal(size=machine.weights.shape)
    machine.vectors[:], machine.links[:] = rng.normal(size=(2, *machine.links.shape)) / 4
    machine.telling[:] = rng.random(machine.telling.shape) < 0.5
    text = b"an insult beside a group, an insult again"
    found, firsts = terms(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
    total = machine.bias + sum(machine.weights[i] for i in found)
    for n, i in enumerate(found):
        for j in found[:n]:
            total += machine.vectors[i] @ machine.vectors[j]
            if machine.telling[i] != machine.telling[j]:
                total += machine.links[i] @ machine.links[j]
    assert np.isclose(machine.logits(found, firsts)[0], total, atol=1e-4)


def test_network_equals_a_loop_over_places_and_chunks():
    rng = np.random.default_rng(6)
    network = quality.Network.fresh(rng)
    for size in (0, 1, 63, 64, 65, 1000, 20000):
        text = rng.integers(1, 256, size).astype(np.uint8)
        padded = np.concatenate([text, np.zeros(quality.HALF + quality.WIDTH, np.uint8)])
        halves = []
        for start in range(0, max(size, 1), quality.HALF):
            places = range(start, start + quality.HALF, quality.STRIDE)
            # Beyond the end of the text a filter sees zeros; inside it, a half's last places see zeros only at the text's end.
            halves.append(np.max([network.letters[padded[at : at + quality.WIDTH]].ravel() @ network.filters for at in places], axis=0))
        pairs = [np.maximum(a, b) for a, b in zip(halves, halves[1:])] or halves
        judged = [np.maximum(np.maximum(p + network.filter_bias, 0) @ network.judges + network.judge_bias, 0) for p in pairs]
        logit = np.max(judged, axis=0) @ network.output + network.output_bias[0]
        assert np.isclose(network.score(text, np.array([0, size]))[0], 1 / (1 + np.exp(-np.clip(logit, -30, 30))), atol=1e-3), size


def test_a_long_text_gives_a_piece_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "ab" * 5000), (2, "short"), (3, None), (4, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, 1), (4, 1), (5, 1), (2, None)], "doc_id long, label int")
    texts, marks = labelled_sample(docs, labels, 10, 100)
    assert [len(t) for t in texts] == [100, 5, 0] and texts[0] in b"ab" * 51 and marks.tolist() == [1, 0, 1]


def test_long_texts_are_judged_whole():
    rng = np.random.default_rng(0)
    good = [b"plain words stand here " * n for n in rng.integers(1, 20, 60)]
    network = quality.train([*good, *(g + b"$$$ %%% $$$ " * 5 for g in good)], np.repeat([1, 0], 60).astype(np.float32))
    long = b"plain words stand here " * 20000
    texts = [long, long + b"$$$ %%% $$$ " * 8 + long]
    scores = network.score(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]))
    assert scores[0] >= 0.5 > scores[1]


def test_null_and_empty_texts_get_a_score(spark):
    docs = spark.createDataFrame([(1, None, 2.0), (2, "", 2.0), (None, "x", 2.0)], SCHEMA)
    untrained = quality.train([], np.zeros(0, np.float32))
    for scores in (quality.quality_scores(docs, untrained), toxicity_scores(docs, train([], np.zeros(0, np.float32)))):
        rows = scores.collect()
        assert len(rows) == 3 and all(0 <= r.score <= 1 for r in rows)
        assert rows[0].score == rows[1].score
    assert quality.quality_scores(docs.limit(0), untrained).count() == 0
