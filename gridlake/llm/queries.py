"""The corpus operators applied to the tables of a data root, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.llm import (alignment, decontamination, language, licenses, packing, pii, secrets, sharding, simhash,
                          toxicity)
from gridlake.llm.corpus import fold, read

SIMHASH_SHINGLE, SIMHASH_RADIUS = 3, 3


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return simhash.near_duplicates(read(spark, root, "documents"), SIMHASH_SHINGLE, SIMHASH_RADIUS)


def tokenizer_file() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces in training sequences of at most 2048 tokens."""
    pieces = packing.pack_documents(read(spark, root, "documents"), tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items that stand in documents, small edits included."""
    return decontamination.contaminated(read(spark, root, "documents"), read(spark, root, "benchmark"))


def predicted_languages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's language; a quarter of the documents is held out from the profiles."""
    docs = read(spark, root, "documents")
    held_out = fold("doc_id", 4) == 2
    profiles = language.learn_profiles(docs.where(~held_out))
    return language.identify_language(docs, profiles).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """The identifiers in every document: counts and digest of those known by format, and all spans."""
    found = pii.find_identifiers(read(spark, root, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *[count(k) for k in pii.KINDS], F.sha2(pii.span_list(F.col("base")).cast("binary"), 256).alias("base_sha256"),
        pii.span_list(F.concat("base", "discovered")).alias("spans"))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.Model:
    """Learned from the labelled documents, a fifth of them held out."""
    return toxicity.learn(docs, labels.where(fold("doc_id", 5) != 0))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document, with the offsets of the offending words."""
    docs = read(spark, root, "documents")
    scored = toxicity.score_toxicity(docs, toxicity_model(docs, read(spark, root, "labels")))
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """Eight shards of near-equal bytes, copies of a text together."""
    return sharding.shard_documents(read(spark, root, "documents"), 8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """The licence phrases and notices of every document."""
    found = licenses.scan_licenses(read(spark, root, "documents"))
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.get("places", F.lit(0)).cast("long").alias("first_word"),
        F.array_max("places").cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("base_labels")), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base_labels", "notice_labels")), ",").alias("labels"), "score")


def tokenizer_links(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece tokenizer fit together in every document."""
    docs = read(spark, root, "documents")
    with open(tokenizer_file(), encoding="utf-8") as first, \
            open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as second:
        tokenizers = spark.sparkContext.broadcast(alignment.Tokenizers(first.read(), second.read()))
    aligned = alignment.align(docs, tokenizers, alignment.count_links(docs, tokenizers))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    return aligned.select("doc_id", *alignment.COLUMNS[:-1], digest.alias("groups_sha256"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """The secrets in every document: counts and digest of those known by format, and all spans."""
    docs = read(spark, root, "documents")
    found = secrets.find_secrets(docs, secrets.rank_words(docs))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *[count(k) for k in secrets.KINDS[:3]], F.sha2(secrets.span_list(F.col("base")).cast("binary"), 256).alias("base_sha256"),
        secrets.span_list(F.concat("base", "guessed")).alias("spans"))
