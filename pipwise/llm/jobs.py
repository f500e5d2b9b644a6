"""Each text operator over a folder of tables: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pipwise.llm import (license_scan, mixing, outlier_rules, packing, page_text, personal_data, phrases, set_join, site_quality, toxicity,
                         transcripts, vector_dedup, whitening)
from pipwise.llm.storage import read, stored


def _measured(spark: SparkSession, folder: str) -> DataFrame:
    docs = read(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    return stored(outlier_rules.measure(docs).drop("text"), "measured")


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its word counts, whether it fails the fixed limits, and whether it is kept."""
    judged = outlier_rules.judge(_measured(spark, folder))
    return judged.select("doc_id", "_stats.n_words", "_stats.word_chars", "_stats.n_symbols", "_stats.n_dup_lines",
                         "_stats.n_repeat_words", "_verdict.base_failed", "_verdict.kept", "_verdict.distance")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the probability that it is good, with its text, site and section evidence."""
    measured = _measured(spark, folder)
    weights = site_quality.fit_text_classifier(measured, read(spark, folder, "labels"))
    return site_quality.score(measured, weights).select("doc_id", "_quality.*")


def near_duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the size of its shingle set and the component of similar texts it is in."""
    return set_join.similar_texts(read(spark, folder, "documents"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Per vector how many others of its label are almost parallel, and the component they form."""
    return vector_dedup.similar_vectors(read(spark, folder, "embeddings"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.main_text(read(spark, folder, "pages"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 1024 tokens."""
    return packing.pack(read(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out for measuring it."""
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    index, ids = toxicity.fit_index(docs, labels.filter(toxicity.remainder(F.col("doc_id")) != 1))
    scored = toxicity.score_texts(docs, index, ids)
    return scored.select("doc_id", (toxicity.remainder(F.col("doc_id")) == 1).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"), "evidence")


def license_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the licence that its text is, and the licences its lines state."""
    return license_scan.scan(read(spark, folder, "documents"))


#: Shares of the tokens that each language should have.
LANGUAGE_SHARES = {"en": 0.55, "fr": 0.17, "de": 0.15, "es": 0.13}


def language_labelled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents of known language among the labelled ones, as examples of domains."""
    known = labels.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(mixing.LABELLED)
    # No more ids than the limit.
    return docs.join(F.broadcast(known), "doc_id", "left_semi").select("text", F.col("lang").alias("domain"))


def mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per document how often to use it so that languages reach their shares."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "lang")
    mixed = mixing.mix(docs, language_labelled(docs, read(spark, folder, "labels")), LANGUAGE_SHARES)
    return mixed.select("doc_id", "rate", "copies", "domains")


def chat_turns(spark: SparkSession, folder: str) -> DataFrame:
    """Every turn of every conversation with the role read from its text, in canonical form.

    Roles are learnt from one half of the conversations at most and never used for the others.
    """
    turns = read(spark, folder, "conversations")
    known = turns.filter(F.pmod(F.xxhash64("conv_id"), F.lit(2)) == 0)
    return transcripts.recover_roles(turns.select("conv_id", "turn", "text"), transcripts.fit_speakers(known))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's coordinates, scaled to variance 1, along the four directions of largest variance."""
    return whitening.whiten(read(spark, folder, "embeddings"))


def collocated_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return phrases.collocations(read(spark, folder, "documents"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document how many addresses, cards and phone numbers it holds, and where all its personal data lies."""
    found = personal_data.find_in(read(spark, folder, "documents"))

    def of(*kinds: str) -> Column:
        return F.filter("findings", lambda f: f["kind"].isin(*kinds))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in personal_data.ALWAYS]
    return found.select("doc_id", *counts, F.sha2(personal_data.listed(of(*personal_data.ALWAYS)), 256).alias("base_sha256"),
                        personal_data.listed(F.col("findings")).alias("spans"))
