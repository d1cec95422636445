import os
import random

import corpus_pipeline


def made_up_documents():
    """Invented texts: clean ones, copies, rude ones and ones that hold a benchmark item."""
    rng = random.Random(8)
    run = lambda n: " ".join(f"word{rng.randrange(900)}" for _ in range(n))
    items = [run(20) for _ in range(5)]
    docs, labels = {}, []
    for i in range(300):
        text = run(rng.randrange(20, 80))
        rude = i % 3 == 0 and i < 240
        docs[i] = text.replace(" ", " znarkling ", 1) if rude else text
        if i < 200:
            labels.append((i, 1, int(rude)))
    docs[400] = docs[250] = run(60)
    docs[401] = docs[250] + " more"
    docs[402] = f"{run(50)} {items[2]} {run(300)}"
    docs[403] = None
    docs[404] = ""
    gone = {i for i in range(240) if i % 3 == 0} | {400, 401, 402}
    return docs, labels, items, set(docs) - gone


def test_each_stage_takes_effect(spark, tmp_path):
    docs, labels, items, want = made_up_documents()
    rows = [(i, t, "en", "s", len(t or "")) for i, t in docs.items()]
    write = lambda name, data, kind: spark.createDataFrame(data, kind).write.parquet(os.path.join(tmp_path, f"{name}.parquet"))
    write("documents", rows + [rows[0], rows[1]], "doc_id long, text string, lang string, source string, n_chars long")
    write("labels", labels, "doc_id long, quality int, toxic int")
    write("benchmark", list(enumerate(items)), "item_id long, text string")
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in out) == sorted(want)
    assert all(r.n_tokens == len(r.token_ids) // 4 for r in out)


def test_stages_keep_columns_and_take_empty_tables(spark, tiny):
    docs = spark.read.parquet(os.path.join(tiny, "documents.parquet")).withColumn("score", corpus_pipeline.F.lit("x"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, tiny).columns == docs.columns
        assert stage(spark, docs.limit(0), tiny).count() == 0


def test_stages_change_no_value(spark, tmp_path):
    """Columns named like those that the operators work with, and null texts, come out as they went in."""
    names = ["component_id", "kept", "n_shingles", "digest", "found", "score", "predicted", "size_0"]
    docs, labels, items, _ = made_up_documents()
    rows = [(i, t, *[f"{n} {i}" for n in names]) for i, t in docs.items()]
    table = spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"{n} string" for n in names))
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(os.path.join(tmp_path, "labels.parquet"))
    spark.createDataFrame([(None, items[2])], "item_id long, text string").write.parquet(os.path.join(tmp_path, "benchmark.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = [tuple(r) for r in stage(spark, table, str(tmp_path)).collect()]
        assert set(kept) < set(rows) and len(kept) > 200 and rows[-2] in kept, name
        assert (402 in {r[0] for r in kept}) == (name != "decontamination")
