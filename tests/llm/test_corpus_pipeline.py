"""The pipeline's stages over a small folder of tables."""

from __future__ import annotations

import os

import pytest
from conftest import data_dir

import corpus_pipeline
from trailspark.llm import jobs


def test_stages_hand_on_documents(spark, scratch_dir):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    root = data_dir("odd")
    docs = jobs.table(spark, root, "documents")
    columns, sizes = docs.columns, [docs.count()]
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, root).write.parquet(f"{scratch_dir}/{k}")
        docs = spark.read.parquet(f"{scratch_dir}/{k}")
        sizes.append(docs.count())
        if k < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == columns, name
    assert sizes[0] >= sizes[1] > sizes[2] > sizes[3] and sizes[4] == sizes[5] > 0
    assert sizes[1] > 0.95 * sizes[0]
