import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventmap.llm.bpe import read_ranks
from eventmap.llm.lm import CONTEXT, STEP, Model, Words, score


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def tiny():
    return Model.new(np.arange(258.0) % 50)


@pytest.mark.parametrize("first", [0, 3])
def test_gradients_equal_finite_differences(first):
    model, rng = tiny(), np.random.default_rng(1)
    model.weights = {k: v + rng.normal(size=v.shape) / 4 for k, v in model.weights.items()}
    windows = rng.integers(0, 256, (3, 9))

    def loss():
        return -model.logs(windows, first).mean() * math.log(10)

    for name, g in model.gradients(windows, first).items():
        place = np.unravel_index(np.abs(g).argmax(), g.shape)
        w = model.weights[name]
        w[place] += 1e-5
        up = loss()
        w[place] -= 2e-5
        assert g[place] == pytest.approx((up - loss()) / 2e-5, rel=1e-3), name
        w[place] += 1e-5


def test_every_token_is_scored_once_with_its_context():
    model, rng = tiny(), np.random.default_rng(2)
    model.weights = {k: v + (rng.normal(size=v.shape) / 4).astype("float32") for k, v in model.weights.items()}
    ids = rng.integers(0, 256, 3 * STEP + 5)
    padded = np.concatenate([np.full(CONTEXT + 1, 256), ids])
    total = 0.0
    for i, token in enumerate(ids):
        at = i // STEP * STEP  # where this token's window starts
        total += model.logs(padded[None, at:i + CONTEXT + 2])[0, -1]
    assert model.score(iter([ids[:1], ids, ids[:1]]), 256)[1] == pytest.approx(total, rel=1e-5)


def test_context_tells_tokens_of_one_class_apart():
    counts = np.ones(258)
    model, rng = Model.new(counts), np.random.default_rng(5)
    one, other = np.argsort(model.rank)[model.bounds[3]:model.bounds[3] + 2]
    after = {250: one, 251: other}
    texts = [np.array([t for first in rng.choice([250, 251], 60) for t in (first, after[first])]) for _ in range(200)]
    model.train(iter(texts), 256, 40, 1000, lambda step: 0.01)
    for first, token in after.items():
        each = model.logs(np.array([[256] * (CONTEXT + 1) + [first, t] for t in range(258)]), CONTEXT + 1)[:, 0]
        assert (10 ** each).sum() == pytest.approx(1, rel=1e-4)
        assert 10 ** each[token] > 0.9


def test_base_scores_and_held_out_texts(spark, ranks):
    rng = random.Random(3)
    texts = []
    for i in range(240):  # sentences of a fixed order, so that context tells the next word
        texts.append(" ".join(w for _ in range(12) for w in (rng.choice(["red", "blue"]), "house", "stands", "there")))
    rare = ["Zebra only here", None, "", "zebra"]
    docs = list(enumerate(texts + rare)) + [(3, texts[3])]
    rows = spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", F.lit("clash"))
    got = score(rows, F.col("doc_id") % 5 == 2, ranks, steps=150, frequent=4).collect()
    split = lambda t: (t or "").lower().split() + [None]
    counts = Counter(w for d, t in docs if d % 5 != 2 for w in split(t))
    total, distinct = sum(counts.values()), len(counts)
    assert len(got) == len(docs)
    for r in got:
        words = split(dict(docs)[r.doc_id])
        assert (r.held_out, r.n_tokens, r.train_tokens) == (r.doc_id % 5 == 2, len(words), total)
        assert r.n_known == sum(w in counts for w in words)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in words))
    plain = [r for r in got if r.held_out and r.doc_id < 240]
    assert sum(r.score for r in plain) > 0.8 * sum(r.base_score for r in plain)
    assert score(rows.limit(0), F.lit(False), ranks, steps=1).count() == 0


def test_training_grows_with_the_texts(spark, ranks):
    rng = random.Random(4)
    texts = [" ".join(w for _ in range(40) for w in (rng.choice(["red", "blue"]), "house", "stands", "there"))
             for _ in range(1200)]
    mean = []
    for n in (60, 1200):
        rows = spark.createDataFrame(list(enumerate(texts[:n])), "doc_id long, text string").repartition(4)
        got = score(rows, F.col("doc_id") < 20, ranks, steps=1).where("held_out")
        mean.append(got.agg(F.avg("score")).first()[0])
    assert mean[1] > 0.8 * mean[0]


def test_tokens_that_never_occur_have_a_class_of_their_own():
    counts = np.zeros(5000)
    counts[::50] = np.arange(100, 0, -1)
    model = Model.new(counts)
    assert model.bounds[-2] == 100 and set(model.rank[::50]) == set(range(100))


def test_a_training_step_changes_only_what_its_windows_use():
    model, ids = tiny(), np.arange(20, 40)
    model.weights["out"][:] = np.random.default_rng(6).normal(size=model.weights["out"].shape)
    before = model.copy()
    model.train(iter([ids]), 256, 1, 1, lambda step: 0.01)
    moved = np.flatnonzero((model.weights["token"] != before.weights["token"]).any(1))
    assert set(moved) == {*ids[:-1], 256}


def test_subwords_of_many_words_equal_those_of_each(ranks):
    texts = ["Red house, red\tHOUSE", "", "a      b été ", None]
    words = Words(ranks)
    got = words.subwords(*words.of(texts))
    for text, ids in zip(texts, got):
        lower = (text or "").lower().encode().split()
        expected = [i for w in lower for i in words.encoding.encode_ordinary(" " + w.decode())]
        assert ids.tolist() == [*expected, words.end]
