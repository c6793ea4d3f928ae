"""The corpus pipeline on small made-up tables: what each stage removes, masks and keeps."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from epitrend.llm import byte_bpe, jobs


def test_stages_take_effect(spark, workdir):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    pick = random.Random(4)
    prose = lambda n=60: " ".join("".join(pick.choices("aeiorstn", k=pick.randint(2, 8))) for _ in range(n))
    item = prose(30)
    texts = [prose() if i % 4 else prose(1) + " " + "spam " * 50 for i in range(200)]
    texts += [texts[1], texts[1] + " end", f"{prose()} {item}", f"{prose()} password=made-up-value1", None]
    rows = [(i, t, "en", "src", len(t or "")) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(workdir / "documents.parquet"))
    labels = [(i, int(i % 4 > 0), 0) for i in range(200)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(workdir / "labels.parquet"))
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(str(workdir / "benchmark.parquet"))
    result = {r.doc_id: r for r in corpus_pipeline.run(spark, str(workdir)).collect()}
    assert set(result) - {204} == {i for i in range(200) if i % 4} | {203}
    ranks = jobs.read_split_ranks()
    (masked,) = byte_bpe.decode(spark.createDataFrame([result[203]]), ranks).collect()
    assert bytes(masked.decoded).decode().endswith("[secret]")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.where("false"), str(workdir)).columns == docs.columns
