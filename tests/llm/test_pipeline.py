"""The whole corpus pipeline on a small table with odd rows. All texts are made up for the test."""

import random

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long, fingerprint string, removed int"


def _write(spark, folder, docs, passage):
    rows = [(i, t, "en", None, len(t or ""), "x", 1) for i, t in docs]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("b1", passage), ("b2", None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    labels = [(i, 1, int(i is not None and 200 <= i < 240)) for i, _ in docs]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return corpus_pipeline.run(spark, str(folder))


def test_documents_that_are_left(spark, tmp_path):
    rng = random.Random(1)
    words = [f"word{i}" for i in range(2_000)]
    make = lambda n, more=(): " ".join(rng.choice(words + list(more) * 400) for _ in range(n))
    clean = [(i, make(60)) for i in range(200)]
    toxic = [(200 + i, make(60, ("vile", "scum"))) for i in range(40)]
    passage = make(30)
    docs = clean + toxic + [(300, clean[5][1]), (301, make(20) + " " + passage + " " + make(20)), (302, None), (303, "")]
    found = {r.doc_id: r for r in _write(spark, tmp_path, docs, passage).collect()}
    # The copy and the document with the benchmark passage go, clean documents stay.
    assert not {300, 301} & set(found)
    assert len({i for i, _ in clean} & set(found)) >= 195
    assert len({i for i, _ in toxic} & set(found)) <= 10
    assert all(r.decoded == dict(docs)[i] for i, r in found.items() if i < 200)


def test_no_documents(spark, tmp_path):
    assert _write(spark, tmp_path, [], "some words").collect() == []
