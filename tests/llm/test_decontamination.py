import functools
import random

import pytest

from ledgerflow.llm import decontamination


@functools.lru_cache(None)
def words(text):
    return "".join(c if c.isalnum() else " " for c in (text or "").lower()).split()


def shingled(text, k=5):
    w = words(text)
    return {tuple(w[i : i + k]) for i in range(max(1, len(w) - k + 1))} if w else set()


def test_finds_every_item_in_long_texts(spark):
    rng = random.Random(6)
    run = lambda n: [f"v{rng.randrange(3000)}" for _ in range(n)]
    items = [(i, " ".join(run(rng.choice([5, 6, 9, 15, 17, 33, 60, 130])))) for i in range(60)] + [(90, "two words"), (91, None), (92, ""), (93, "V7"), (94, "v1, v2 v3"), (95, "no where at all")]
    texts = [(0, None), (1, ""), (2, "Two, words!"), (3, " ".join(t for _, t in items if t)), (1000, "one two; words " + " ".join(run(3000)) + " v1 v2 v3"), (1001, "two")]
    for i in range(4, 300):
        body = run(rng.randrange(0, 2000))
        for _ in range(rng.randrange(0, 3)):
            piece = items[rng.randrange(60)][1].upper().split()
            if rng.random() < 0.3:
                piece = piece[: int(len(piece) * 0.6)]
            at = rng.randrange(len(body) + 1)
            body[at:at] = [", ".join(piece)]
        texts.append((i, " ".join(body)))
    want = {}
    for i, t in texts:
        held = shingled(t)
        for j, item in items:
            share = len(held & shingled(item)) / max(1, len(shingled(item)))
            if 0 < len(short := words(item)) < 5:
                share = float(any(words(t)[k : k + len(short)] == short for k in range(len(words(t)))))
            if share >= 0.8:
                want[i, j] = share
    got = decontamination.find_items(spark.createDataFrame(texts, "doc_id int, text string"), spark.createDataFrame(items, "item_id int, text string")).collect()
    assert {(r.doc_id, r.item_id): pytest.approx(r.containment) for r in got} == want
    assert len(got) == len(want) > 200


def test_repeated_rows_and_empty_tables(spark):
    items = spark.createDataFrame([(1, "a b c d e f g"), (1, "a b c d e f g"), (None, "q r s t u v")], "item_id int, text string")
    texts = spark.createDataFrame([(5, "x a b c d e f g y"), (5, "x a b c d e f g y"), (None, "q r s t u v")], "doc_id int, text string")
    got = decontamination.find_items(texts, items).collect()
    assert {(r.doc_id, r.item_id, r.containment) for r in got} >= {(5, 1, 1.0)} and len([r for r in got if r.doc_id]) == 1
    assert decontamination.find_items(texts.limit(0), items).count() == 0
    assert decontamination.find_items(texts, items.limit(0)).count() == 0
