"""Stages of the corpus pipeline on rows with missing and repeated ids."""

from __future__ import annotations

import corpus_pipeline


def test_quality_judges_each_row_by_its_own_text(spark, data_dir):
    source = f"{data_dir}/sf0.01"
    docs = spark.read.parquet(f"{source}/documents.parquet")
    kept = corpus_pipeline.quality(spark, docs, source)
    good = kept.where("doc_id IS NOT NULL AND n_chars > 500").orderBy("doc_id").first()
    bad = docs.join(kept, "doc_id", "left_anti").select(docs.columns).orderBy("doc_id").first()
    extra = spark.createDataFrame([(None, *good[1:]), (bad[0], *good[1:]), (None, *bad[1:])], docs.schema)
    got = corpus_pipeline.quality(spark, docs.union(extra), source)
    assert [r.text for r in got.where("doc_id IS NULL").collect()] == [good.text]
    assert [r.text for r in got.where(got.doc_id == bad.doc_id).collect()] == [good.text]


def _docs(spark, data_dir, rows):
    """Rows of (doc_id, text) in the columns of the documents."""
    schema = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").schema
    full = [{"doc_id": i, "text": text, "lang": "en", "source": "s", "n_chars": len(text or "")} for i, text in rows]
    return spark.createDataFrame([tuple(row[name] for name in schema.names) for row in full], schema)


def _texts(df):
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)


def test_deduplication_removes_copies_and_nothing_else(spark, data_dir):
    # texts made up for the test
    clean = "every row here has words of its own and no other row says the same"
    copy = "these few words were copied again and again from one page to the next"
    rows = [(1, copy), (2, copy), (2, clean), (None, copy), (None, copy), (7, None), (7, None), (1, copy)]
    got = corpus_pipeline.deduplicate(spark, _docs(spark, data_dir, rows), "")
    assert _texts(got) == sorted([(1, copy), (2, clean), (7, None)], key=str)
    unnamed = corpus_pipeline.deduplicate(spark, _docs(spark, data_dir, [(None, copy), (None, copy), (None, clean)]), "")
    assert _texts(unnamed) == sorted([(None, copy), (None, clean)], key=str)


def test_later_stages_keep_every_row(spark, data_dir):
    # texts and the address are made up for the test
    shared = " ".join(f"word{i}" for i in range(30))
    rows = [(1, shared + " first"), (None, shared + " none"), (3, "write to ann@example.org"), (3, None), (3, None),
            (4, ""), (4, "a b"), (4, "a b")]
    docs = _docs(spark, data_dir, rows)
    cut = corpus_pipeline.cut_repeats(spark, docs, "")
    assert _texts(cut) == sorted([(None, shared + " none"), (1, "first"), *rows[2:]], key=str)
    assert {r.n_chars == len(r.text) for r in cut.where("text IS NOT NULL").collect()} == {True}
    safe = corpus_pipeline.personal_data(spark, docs, "")
    assert safe.columns == docs.columns and safe.count() == len(rows)
    assert _texts(safe.where("text LIKE 'write%'")) == [(3, "write to <email>")]
    packed = corpus_pipeline.pack(spark, docs, "")
    assert packed.count() == len(rows) and packed.where("doc_id = 3").count() == 3


def test_every_stage_takes_an_empty_table(spark, data_dir):
    empty = _docs(spark, data_dir, [])
    for name, stage in corpus_pipeline.STAGES:
        got = stage(spark, empty, f"{data_dir}/sf0.001")
        assert got.count() == 0 and (name == "packing" or got.columns == empty.columns)


def test_run_packs_what_the_stages_keep(spark, data_dir):
    sequences = corpus_pipeline.run(spark, f"{data_dir}/sf0.001")
    totals = sequences.groupBy("sequence_id").agg({"length": "sum"}).collect()
    assert max(r[1] for r in totals) <= 2048
    assert 100 < sequences.select("doc_id").distinct().count() < 200
