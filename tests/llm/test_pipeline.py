"""Which planted documents each stage of the corpus pipeline keeps."""

from __future__ import annotations

import numpy as np

import corpus_pipeline
from salescope.llm import byte_bpe
from tests.llm.corpus import prose, table

# Made-up key for the test.
SECRET = "Zq7rT4kk9LmN2xWvB5cD8fGh"


def test_stages_remove_what_they_should_and_nothing_else(spark, scratch):
    passage = prose(900, 40)
    good = [(i, prose(i, 130)) for i in range(40)]
    edited = " ".join("changed" if k == 60 else word for k, word in enumerate(good[3][1].split()))
    planted = [(100, "too short"), (101, "\n".join(["one two three four"] * 20)), (102, good[5][1]), (103, edited),
               (104, f"{prose(70, 80)} {passage} {prose(71, 60)}"), (105, f"{prose(72, 90)} token = {SECRET} {prose(73, 40)}")]
    table(spark, good + planted).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    kept = {i for i, _ in good} | {i for i, _ in planted}
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    columns = docs.columns
    gone = {"quality_rules": {100, 101}, "near_duplicates": {102, 103}, "benchmark_decontamination": {104}, "secret_removal": set(), "tokenisation": set()}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, scratch)
        kept -= gone[name]
        assert {r.doc_id for r in docs.select("doc_id").collect()} == kept, name
        assert name == "tokenisation" or docs.columns == columns
    whole = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch).collect()}
    assert set(whole) == kept
    coder = byte_bpe.ByteBpe(byte_bpe.build_model(byte_bpe.read_ranks(byte_bpe.vocabulary_path())))
    text = coder.decode(whole[105].ids).decode()
    assert SECRET not in text and "[secret]" in text and np.frombuffer(whole[105].ids, "<u4").size == whole[105].n_tokens
    assert coder.decode(whole[7].ids).decode() == good[7][1]
