"""The corpus pipeline over a small invented table with nulls, copies, a leak and a secret."""

from __future__ import annotations

import random
import tempfile

import corpus_pipeline


def test_each_stage_takes_effect_and_clean_documents_stay(spark):
    root = tempfile.mkdtemp(prefix="run-")
    words = ["river", "stone", "cloud", "garden", "window", "silver", "morning", "paper", "travel", "music"]

    def text(seed: int) -> str:
        return " ".join(random.Random(seed).choices(words, k=60))

    # The password is made up for the test.
    texts = [text(1), text(1), text(2), text(3) + " password=Zx81kQ09vLm2", None, "12 34", "before " + text(9)]
    rows = [(i, t, "en", None, None if t is None else len(t), "kept") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, found string").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(1, text(9))], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    setting = spark.conf.get(corpus_pipeline.BATCH_SETTING)
    left = {r.doc_id: r for r in corpus_pipeline.run(spark, root).collect()}
    assert set(left) == {0, 2, 3} and all(r.round_trip and r.n_tokens > 0 for r in left.values())
    assert spark.conf.get(corpus_pipeline.BATCH_SETTING) == setting
    docs = spark.read.parquet(f"{root}/documents.parquet")
    assert {r.found for r in corpus_pipeline.keep_known_languages(spark, docs, root).collect()} == {"kept"}
    assert "Zx81kQ09vLm2" not in corpus_pipeline.redact_secrets(spark, docs.where("doc_id = 3"), root).first().text
