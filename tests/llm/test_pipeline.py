"""The corpus pipeline end to end on a small invented corpus with one document for each step to drop."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizer files")
def test_each_step_drops_its_own(spark, documents, prose, odd_texts, tmp_path):
    item = prose(900, 25)
    rows = [(i, prose(i, 60), "en", f"s{i % 3}") for i in range(200)]
    rows += [(300, prose(5, 60) + " end", "en", "s0"), (301, prose(6, 60), None, None), (302, f"{prose(7000, 60)} {item}", "en", "s1")]
    rows += [(400 + i, t, None, None) for i, t in enumerate(odd_texts)]
    documents(rows).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(0, 200, 2)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == documents([]).columns, name
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
    good, apart, clean, mixed = kept
    odd_good = {406, 407, 408}  # the odd texts that are long enough and do not repeat themselves
    assert good == {*range(200), 300, 301, 302} | odd_good
    assert apart == good - {300, 301, 406, 407}  # two odd texts repeat document 1
    assert clean == apart - {302}
    assert mixed <= clean

    tokens = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in tokens} == mixed
    assert sum(r.n_tokens for r in tokens) == max(r.start + r.n_tokens for r in tokens)
