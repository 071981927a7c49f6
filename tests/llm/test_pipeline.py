"""The corpus pipeline as a whole. All texts are made up."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from postlake.llm.queries import pack_documents

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, sentences=12):
    rng = random.Random(seed)
    word = lambda k: rng.choice(["the", "and", "of", "to"]) if k % 3 == 0 else "".join(rng.choices("abcdefghilmnorstu", k=rng.randint(3, 8)))
    return " ".join(" ".join(word(k) for k in range(10)).capitalize() + "." for _ in range(sentences))


@pytest.fixture()
def made(spark, data_root, tmp_path):
    """Writes a data folder with the given documents and the labelled ones to learn from."""
    known = os.path.join(data_root, "sf0.001")
    base = spark.read.parquet(f"{known}/documents.parquet")
    spark.read.parquet(f"{known}/labels.parquet").write.parquet(str(tmp_path / "labels.parquet"))

    def write(rows, with_known=True):
        docs = spark.createDataFrame(rows, SCHEMA)
        (docs.unionByName(base) if with_known else docs).write.parquet(str(tmp_path / "documents.parquet"))
        return str(tmp_path)

    return write


def test_copies_stay_once_and_repeats_go(spark, made, tmp_path):
    passage, clean, twin = prose(1, 6), prose(2), prose(3)
    texts = {
        9001: clean, 9002: twin, 9003: twin, 9004: twin + " more", 9005: None, 9006: "", 9007: "# $ | < >",
        9008: f"{prose(4)} Here {passage} there {prose(5)}", 9009: f"{prose(6)} Now {passage} then {prose(7)}",
    }
    rows = [(i, t, "en", "web", None) for i, t in texts.items()] + [(9002, twin, "en", "web", None), (None, prose(8), None, None, None)]
    folder = str(tmp_path / "run")
    data = made(rows)
    got = corpus_pipeline.run(spark, data, folder)
    placed = {r["doc_id"]: r["n"] for r in got.groupBy("doc_id").agg({"piece_tokens": "sum"}).toDF("doc_id", "n").collect()}
    made_ids = {i for i in placed if i is None or i > 9000}
    assert made_ids == {9001, 9002, 9008, 9009, None}
    without = spark.createDataFrame([(1, clean), (2, twin), (3, f"{prose(4)} Here there {prose(5)}")], "doc_id long, text string")
    full = {r["doc_id"]: r["piece_tokens"] for r in pack_documents(without).collect()}
    assert (placed[9001], placed[9002], placed[9008]) == (full[1], full[2], full[3])

    # started again, a run goes on after the stages that it finds
    before = sorted(os.listdir(folder))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, corpus_pipeline.run(spark, data, folder).collect()), key=repr)
    assert sorted(os.listdir(folder)) == before and len(before) == len(corpus_pipeline.STAGES)


def test_no_documents(spark, made):
    assert corpus_pipeline.run(spark, made([], with_known=False)).collect() == []
