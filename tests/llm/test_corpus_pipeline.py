"""Stages of the corpus pipeline on made-up documents: each keeps what it should and returns the columns it got."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline

DOCS = "doc_id long, text string, lang string, source string, copies double, rate string, domains string"


def prose(seed: int, words: int = 80) -> str:
    rng = random.Random(seed)
    stock = ["".join(rng.choice("aeiourstlnm") for _ in range(rng.randint(2, 9))) for _ in range(300)]
    return " ".join(rng.choice(stock) for _ in range(words)) + "."


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("tables")
    rows = [(i, prose(i), ["en", "de"][i % 2], "a", 7.5, "r", "d") for i in range(60)]
    rows += [(100 + i, prose(i), "en", "b", 7.5, "r", "d") for i in range(5)]
    # Null, empty and repeated ids and texts.
    rows += [(200, None, None, None, None, None, None), (201, "", "en", "a", 1.0, "", ""), (None, prose(900), "en", "a", 1.0, "", ""),
             (202, prose(901), "en", "a", 1.0, "", ""), (202, prose(901), "en", "a", 1.0, "", ""), (202, prose(902), "en", "a", 1.0, "", "")]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(60)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_one_document_of_each_group_stays(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = pipeline.keep_one_of_each_group(spark, docs, folder)
    assert kept.columns == docs.columns
    ids = sorted((r.doc_id is None, r.doc_id or 0) for r in kept.select("doc_id").collect())
    assert ids == [*((False, i) for i in range(60)), (False, 200), (False, 201), (False, 202), (False, 202), (True, 0)]


def test_mixing_keeps_columns_of_its_own_names(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    mixed = pipeline.mix_languages(spark, docs, folder)
    assert mixed.schema == docs.schema
    assert {(r.copies, r.rate, r.domains) for r in mixed.filter("doc_id < 200").collect()} == {(7.5, "r", "d")}
    assert mixed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_every_stage_works_on_an_empty_table(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for name, stage in pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0, name


def test_whole_run_places_every_token_of_what_it_kept(spark, folder):
    packed = pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in packed} >= set(range(10))
    ends: dict[int, int] = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 1024
