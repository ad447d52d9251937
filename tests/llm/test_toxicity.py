"""The toxicity model: held-out accuracy, unseen spellings and odd input."""

import math
import random

import numpy as np

from matchframe.llm import jobs, toxicity


def sentence(draw, bad=()):
    """Made-up words, with some insults mixed in."""
    words = ["".join(draw.choice(["ba", "lo", "mi", "ter", "sun", "ka"]) for _ in range(draw.randint(1, 3))) for _ in range(40)]
    for word in bad:
        words.insert(draw.randrange(len(words)), word)
    return " ".join(words)


def fit(spark, make_documents, texts, toxic):
    labels = spark.createDataFrame(list(enumerate(toxic)), "doc_id long, toxic int")
    return toxicity.fit_on_labels(make_documents(list(enumerate(texts))), labels)


def test_unseen_misspellings(spark, make_documents):
    draw = random.Random(0)
    texts = [sentence(draw, ["stupid", "idiot"] if i % 4 == 0 else ()) for i in range(600)]
    model = fit(spark, make_documents, texts, [int(i % 4 == 0) for i in range(600)])
    bad = [model.score(sentence(draw, ["stuupid", "idiott"])) for _ in range(50)]
    good = [model.score(sentence(draw)) for _ in range(50)]
    assert min(bad) > max(good)


def plain_grams(text):
    """The character n-grams of each word between spaces, as the model reads them."""
    joined = f" {' '.join(text.lower().split())} "
    return [joined[i:i + n] for n in toxicity.GRAM_LENGTHS for i in range(len(joined) - n + 1) if " " not in joined[i + 1:i + n - 1]]


def test_scores_equal_a_plain_forward_pass():
    """The mean of the n-grams' vectors through the softmax, one n-gram at a time."""
    training = toxicity.Training.begin(4, 1)
    training.vectors[:] = np.random.default_rng(2).normal(size=training.vectors.shape)
    training.bias[:] = 0.3, -0.2
    for text in ("Some words, and a wörd", "a", "one  two\nthree", "x" * 40):
        buckets = [bucket for piece in toxicity.gram_buckets(text) for bucket in piece.tolist()]
        assert len(buckets) == len(plain_grams(text))
        mean = [sum(float(training.vectors[bucket, d]) for bucket in buckets) / len(buckets) for d in range(4)]
        odds = [math.exp(sum(mean[d] * training.softmax[d, label] for d in range(4)) + training.bias[label]) for label in (0, 1)]
        assert abs(training.model().score(text) - odds[1] / sum(odds)) < 1e-5


def test_pieces_of_long_texts_add_up(monkeypatch):
    text = "some words to split " * 50
    whole = sorted(b for piece in toxicity.gram_buckets(text) for b in piece.tolist())
    monkeypatch.setattr(toxicity, "PIECE_CHARS", 64)
    pieces = list(toxicity.gram_buckets(text))
    assert len(pieces) > 5
    assert sorted(b for piece in pieces for b in piece.tolist()) == whole


def test_learning_follows_the_gradient():
    """A step lowers the loss by what its numeric gradient tells."""
    training = toxicity.Training.begin(4, 3)
    training.vectors[:50] = np.random.default_rng(0).normal(size=(50, 4))
    ids, shares = np.arange(10, 20, dtype=np.int32), np.full(10, 0.1, np.float32)

    def loss(vectors):
        logits = shares @ vectors[ids] @ training.softmax + training.bias
        return float(np.log(np.exp(logits).sum()) - logits[1])

    before, gradient = training.vectors.astype(np.float64), np.zeros((10, 4))
    for i in range(10):
        for d in range(4):
            moved = before.copy()
            moved[10 + i, d] += 1e-4
            gradient[i, d] = (loss(moved) - loss(before)) / 1e-4
    training.learn(ids, shares, 1, 0.5)
    assert np.allclose(training.vectors[10:20], before[10:20] - 0.5 * gradient, atol=1e-3)
    assert (training.vectors[:10] == before[:10].astype(np.float32)).all()


def test_long_texts(spark, make_documents):
    draw = random.Random(1)
    texts = [" ".join([sentence(draw, ["stupid"] if i % 2 else ())] * 3000) for i in range(6)]
    model = fit(spark, make_documents, texts, [i % 2 for i in range(6)])
    scores = [model.score(text) for text in texts]
    assert max(scores[0::2]) < 0.5 < min(scores[1::2])


def test_odd_input(spark, make_documents, odd_rows):
    labels = spark.createDataFrame([(1, 1), (1, 0), (2, None), (None, 1), (3, 0), (5, 1)], "doc_id long, toxic int")
    documents = make_documents(odd_rows)
    for known in (labels, labels.limit(0)):
        scored = toxicity.score_documents(documents, toxicity.fit_on_labels(documents, known)).collect()
        assert len(scored) == len(odd_rows) and all(0 <= row["score"] <= 1 for row in scored)


def test_held_out_accuracy(spark, medium_dir):
    labels = spark.read.parquet(f"{medium_dir}/../sf0.1/labels.parquet")
    scored = jobs.score_toxicity(spark, f"{medium_dir}/../sf0.1").join(labels, "doc_id").filter("held_out").toPandas()
    toxic = scored["toxic"] == 1
    assert ((scored["predicted"] == 1) == toxic).mean() > 0.93
    assert (scored["predicted"][toxic] == 1).mean() > 0.85
