"""From raw documents to packed training sequences, in five stages.

``STAGES`` names each stage and its function of (spark, docs, folder). ``run`` applies them to the
``documents`` table of a folder, writing the result of each stage before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipwise.llm import jobs, mixing, outlier_rules, packing, set_join, site_quality
from pipwise.llm.storage import few, read, stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return site_quality.keep_good(docs, read(spark, sf_dir, "labels"))


def keep_regular_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the fixed limits and are no outliers of their language and source."""
    return outlier_rules.apply_rules(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that of the smallest id, of each group of similar texts."""
    found = set_join.similar_texts(docs).filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
    # Ids that occur with several texts keep each of them; a row that occurs twice is kept once.
    rows = stored(found.select(F.xxhash64("doc_id").alias("_id"), F.coalesce("text_hash", F.lit(0)).alias("_text")), "kept")
    keys = stored(rows.distinct(), "kept-keys")
    kept = docs.withColumns({"_id": F.xxhash64("doc_id"), "_text": F.coalesce(F.xxhash64("text"), F.lit(0))}).join(few(keys), ["_id", "_text"], "left_semi")
    if rows.count() > keys.count():
        kept = kept.dropDuplicates(["_id", "_text"])
    return kept.select(*docs.columns)


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated so that languages reach their shares of the tokens."""
    labelled = jobs.language_labelled(docs, read(spark, sf_dir, "labels"))
    # Documents may have columns named like the results of mixing.
    mixed = mixing.mix(docs, labelled, jobs.LANGUAGE_SHARES, floor=1.0, prefix="_mixed_")
    return mixing.repeat(mixed, docs.columns, prefix="_mixed_")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 1024 tokens."""
    return packing.pack(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("quality rules", keep_regular_documents),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("mixing to target weights", mix_languages),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
