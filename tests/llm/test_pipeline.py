"""The corpus pipeline on a small folder with planted copies, passages, benchmark text and nulls."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import prose

LANGUAGES = {"en": "abcdefgh", "de": "ijklmnop"}


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Documents left after each stage, by name.  All texts are made up for the test."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, prose(i, 120, LANGUAGES[lang]), lang, "web", 0) for i in range(200) for lang in [["en", "de"][i % 2]]]
    near = rows[10][1].split()
    near[60] = "abcd"
    passage = "\n".join(prose(900 + k, 9) for k in range(4))
    asked = prose(950, 30)
    rows += [(300, rows[10][1], "en", "web", 0), (301, " ".join(near), "en", "web", 0), (302, None, None, "web", 0), (303, "", "en", None, 0)]
    rows += [(310 + k, f"{prose(960 + k, 80)}\n{passage}\n{prose(970 + k, 80)}", "en", "web", 0) for k in range(2)]
    rows += [(320, f"{prose(980, 90)} {asked} {prose(981, 90)}", "en", "web", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.coalesce(2).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("q1", asked)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    left, docs = {}, spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        left[name] = docs = spark.read.parquet(f"{folder}/{name}")
    return left


def ids(docs):
    return {r[0] for r in docs.select("doc_id").distinct().collect()}


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="packing needs a tokenizer file")
def test_each_stage_takes_out_what_it_should(stages):
    named, lines, unique, clean, packed = (ids(docs) for docs in stages.values())
    assert not {302, 303} & named and set(range(200)) <= named
    assert lines == named
    texts = {r["doc_id"]: r["text"] for r in stages["line_dedup"].where(F.col("doc_id").isin(310, 311)).collect()}
    assert texts[310].count("\n") == 5 and texts[311].count("\n") == 1
    assert named - unique == {300, 301}
    assert unique - clean == {320}
    assert packed == clean and stages["packing"].where("offset + length > 2048").count() == 0
