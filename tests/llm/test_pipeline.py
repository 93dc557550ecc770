"""The pipeline from documents to token ids, stage by stage."""

from __future__ import annotations

import corpus_pipeline
from cabcorpus.llm.byte_bpe import read_ranks, vocabulary
from cabcorpus.llm.tables import discard, staged


def test_each_stage_works_on_what_the_one_before_kept(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").withColumn("quality score", corpus_pipeline.F.lit("clash"))
    texts, columns = {r.doc_id: r.text for r in docs.collect()}, docs.columns
    left = set(texts)
    for name, stage in corpus_pipeline.STAGES:
        docs = staged(stage(spark, docs, small_dir), "stage")
        ids = [r.doc_id for r in docs.select("doc_id").collect()]
        assert len(ids) == len(set(ids)) and left >= set(ids), name
        left = set(ids)
        assert docs.columns == (columns if name != "token ids" else [c for c in columns if c != "text"] + ["ids"])
    assert 0 < len(left) < len(texts)
    words = vocabulary(read_ranks())
    assert all(r.ids == words.encode(texts[r.doc_id] or "").tolist() for r in docs.collect())
    assert {r.doc_id for r in corpus_pipeline.run(spark, small_dir).select("doc_id").collect()} == left


def test_odd_and_empty_documents_pass_through(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, odd_dir).count() <= docs.count()
        assert stage(spark, docs.limit(0), odd_dir).count() == 0


def test_discarded_tables_are_deleted(spark):
    table = staged(spark.range(5), "numbers")
    folder = table.inputFiles()[0].rsplit("/", 1)[0]
    assert spark.read.parquet(folder).count() == 5
    discard(table)
    files = spark._jvm.org.apache.hadoop.fs.Path(folder).getFileSystem(spark._jsc.hadoopConfiguration())
    assert not files.exists(spark._jvm.org.apache.hadoop.fs.Path(folder))
