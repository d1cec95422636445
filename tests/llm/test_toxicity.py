import random

import numpy as np
import pytest

from ledgerflow.llm import toxicity

SYLLABLES = ["ka", "lo", "mi", "ren", "tus", "vo", "an", "er"]


def sentence(rng, n):
    return " ".join("".join(rng.choice(SYLLABLES) for _ in range(rng.randrange(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def labelled():
    """Made-up texts; rude ones hold one of three invented insults."""
    rng, out = random.Random(3), []
    for i in range(600):
        words = sentence(rng, rng.randrange(3, 60)).split()
        if i % 4 == 0:
            words.insert(rng.randrange(len(words)), rng.choice(["Blorgface,", "znarkling", "QUIXWIT!"]))
        out.append((i, " ".join(words), int(i % 4 == 0)))
    return out


def test_held_out_accuracy(spark, labelled):
    texts = spark.createDataFrame(labelled, "doc_id int, text string, score int")
    labels = spark.createDataFrame([(i, t) for i, _, t in labelled if i % 5] + [(9999, 1), (1, None)], "doc_id int, toxic int")
    model = toxicity.train(texts, labels)
    assert np.array_equal(model.weights, toxicity.train(texts.repartition(3), labels).weights)
    got = {r.doc_id: r.predicted for r in toxicity.score(texts, model).collect()}
    truth = {i: t for i, _, t in labelled}
    assert len(got) == 600
    assert np.mean([got[i] == truth[i] for i in truth if i % 5 == 0]) > 0.97


def test_odd_rows(spark, labelled):
    model = toxicity.fit((t, y) for _, t, y in labelled)
    rows = [(None, None), (1, ""), (1, ""), (2, "a"), (3, sentence(random.Random(4), 20000) + " znarkling")]
    out = toxicity.score(spark.createDataFrame(rows, "doc_id int, text string"), model).collect()
    assert [r.predicted for r in out] == [0, 0, 0, 0, 1]
    assert toxicity.score(spark.createDataFrame([], "text string"), model).count() == 0


def test_one_class_or_none(spark):
    rows = spark.createDataFrame([("a b c",)], "text string")
    for known, want in (([], 0), ([("x", 0)], 0), ([("x", 1)], 1)):
        assert toxicity.score(rows, toxicity.fit(iter(known))).first().predicted == want


def test_grams_do_not_cross_texts():
    data, bounds = np.frombuffer(b"abcdefgh", np.uint8), np.array([0, 3, 8])
    of, feature = toxicity.grams(data, bounds)
    alone = toxicity.grams(data[3:], np.array([0, 5]))[1]
    assert set(of.tolist()) == {1} and sorted(feature) == sorted(alone)


def test_long_clean_texts_pass():
    """Over 1 MB of harmless text stays clean though many labels are wrong; one insult in it counts."""
    # Made-up texts of random words. Two in five of the toxic rows hold no insult.
    rng = random.Random(5)
    vocabulary = ["".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(rng.randrange(3, 9))) for _ in range(20_000)]

    def prose(n):
        return " ".join(vocabulary[int(len(vocabulary) * rng.random() ** 2)] for _ in range(n))

    rows = [(prose(150) + (" znarkling " + prose(20) if i % 4 == 0 and i % 5 > 1 else ""), int(i % 4 == 0)) for i in range(2_000)]
    model = toxicity.fit(iter(rows))
    clean = prose(180_000)
    texts = [clean, clean[:600_000] + " znarkling " + clean[600_000:], "", "znarkling"]
    assert len(clean) > 1_000_000
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    bounds = np.cumsum([0, *map(len, texts)])
    odds = toxicity.log_odds(data, bounds, model, toxicity._sieve(model.names))
    assert (odds > 0).tolist() == [False, True, False, True]
