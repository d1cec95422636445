import os
import re
from collections import Counter, defaultdict

import pytest

from ledgerflow.llm.collocations import collocations, document_collocations, frequent_phrases

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(rows, least=30, best=2000):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(UPPER)):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        held = Counter()
        for p, a in candidates.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    held[p[i : i + k]] = max(held[p[i : i + k]], a)
        scored = []
        for p, a in candidates.items():
            if 100 * held[p] < 80 * a:
                score, _, l, r = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:best], 1)]
    return sorted(out)


# Made-up texts: repeated words, one very long text, odd characters, nulls and repeated rows.
ROWS = [
    *[("en", "New York City, New York City! a a a a a")] * 12,
    *[("en", f"in other words {i} in other news; the  New\tYork xÉté Été")for i in range(25)],
    ("en", "to be or not to be " * 20_000), ("en", None), ("en", ""), ("de", "..."), (None, "so it goes\n" * 40), ("und", "so it goes"),
]


@pytest.mark.parametrize("least, best", [(30, 2000), (10, 5)])
def test_phrases_match_brute_force(spark, least, best):
    docs = spark.createDataFrame(ROWS, "lang string, text string").selectExpr("*", "1 as n", "2 as key")
    assert sorted(map(tuple, collocations(docs, least=least, best=best).collect())) == brute_force(ROWS, least, best)


def test_counts_do_not_depend_on_shards(spark):
    docs = spark.createDataFrame(ROWS, "lang string, text string")
    one, many = (sorted(map(tuple, frequent_phrases(docs, shards=s)[0].select("lang", "phrase", "n", "lefts", "rights").collect())) for s in (1, 5))
    assert one == many and len(one) > 10


def test_counts_do_not_depend_on_free_slots(spark):
    # Made-up texts: words repeated in a row, some only just often enough.
    rows = [("en", f"w{i} w{i} w{i} w{i} w{i}") for i in range(300) for _ in range(15 + i % 20)]
    docs = spark.createDataFrame(rows, "lang string, text string")
    free, crowded = (sorted(map(tuple, frequent_phrases(docs, slots=s)[0].select("lang", "phrase", "n").collect())) for s in (1 << 24, 1 << 10))
    counts = Counter((lang, " ".join(text.split()[:k])) for lang, text in rows for k in range(1, 5) for _ in range(6 - k))
    assert free == crowded == sorted((*p, n) for p, n in counts.items() if n >= 30)


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).collect() == []


def test_given_documents(spark, data_root):
    for folder in ("sf0.001", "odd"):
        root = os.path.join(data_root, folder)
        rows = spark.read.parquet(os.path.join(root, "documents.parquet")).select("lang", "text").collect()
        assert sorted(map(tuple, document_collocations(spark, root).collect())) == brute_force(rows)
