import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import lattice_lm

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def segmentations(word, pieces):
    if not word:
        return 1.0
    return sum(math.exp(pieces[word[:n]]) * segmentations(word[n:], pieces) for n in range(1, len(word) + 1) if word[:n] in pieces)


def test_forward_sums_all_segmentations():
    pieces = {b" ": -1.0, b" a": -2.0, b"a": -1.5, b"b": -3.0, b"ab": -2.5, b"aba": -4.0, b"bab": -3.5, b" abb": -9.0}
    model = lattice_lm.PieceModel(pieces)
    for word in (b"a", b"ab", b"abab", b"bababaab", b"abba"):
        assert model.log_prob(word) == pytest.approx(math.log(segmentations(b" " + word, pieces)))
    counts = {}
    model.expect(b"abab", 3, counts)
    assert sum(len(p) * n for p, n in counts.items()) == pytest.approx(15, rel=1e-3)


def test_weights_are_a_distribution():
    first = lattice_lm.vocabulary_weights(PATH)
    assert sum(map(math.exp, first.values())) == pytest.approx(1)
    assert all(bytes([b]) in first for b in range(256))


@pytest.mark.parametrize("frequent", [2_000_000, 1, 8])
def test_base_model_same_as_plain_counts(spark, monkeypatch, frequent):
    monkeypatch.setattr(lattice_lm, "FREQUENT_WORDS", frequent)
    texts = ["The cat the", None, "", "cat\tdog\nÉ É é", "new words the", "x" * 3000, "the the", "the the", " \x1c "]
    rows = spark.createDataFrame([(i, t, i != 4 and i != 5, 1.0) for i, t in enumerate(texts)], "doc_id int, text string, learn boolean, score double")
    got = {r.doc_id: r for r in lattice_lm.score(rows, F.col("learn"), PATH).collect()}
    split = [[*bytes.split((t or "").encode().lower()), None] for t in texts]
    c = Counter(w for i, s in enumerate(split) if i not in (4, 5) for w in s)
    n, v = sum(c.values()), len(c)
    assert len(got) == len(texts)
    for i, s in enumerate(split):
        r = got[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(s), sum(c[w] > 0 for w in s), n)
        assert r.base_score == pytest.approx(sum(math.log10((c[w] + 1) / (n + v + 1)) for w in s))
        assert -math.inf < r.score < 0
    assert got[6].score == got[7].score > got[4].score


def test_empty_table(spark):
    rows = spark.createDataFrame([], "doc_id int, text string")
    assert lattice_lm.score(rows, F.lit(True), PATH).count() == 0
