"""Corpus jobs over the tables of one folder.

Each function takes (spark, tables_dir), applies its operator to the whole
table and returns one row for each input row unless it says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftscope.llm import (bpe, embedding_duplicates, licenses, mixing, near_duplicates, personal_data, quality_classifier, quality_rules,
                            token_counts, toxicity)
from driftscope.session import materialize
from driftscope.sources.tables import read_table


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    path = bpe.tokenizer_path("word_bpe_49k.json")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return bpe.round_trip(docs, path).select("doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"),
                          bpe.digest_of_ids(F.col("token_ids")).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return near_duplicates.group_near_duplicates(docs).select("doc_id", "group_id", "group_size", "kept")


def document_token_counts(spark: SparkSession, tables_dir: str, limit: int = 512) -> DataFrame:
    """Tokens of every document, and whether they exceed ``limit``."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    counted = token_counts.count_tokens(docs, bpe.tokenizer_path("byte_bpe_50k.json"))
    return counted.select("doc_id", F.octet_length("text").cast("bigint").alias("n_bytes"), "n_tokens",
                          (F.col("n_tokens") > limit).alias("over_limit"))


def mixed_documents(spark: SparkSession, tables_dir: str, weights: tuple[float, ...] = (5, 2, 1)) -> DataFrame:
    """How many words a weighted mix of sources takes from each document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return mixing.mix_sources(docs, weights).select("doc_id", "source", "size", "source_size", "target", (
        F.col("copies") * F.col("size")).alias("taken"))


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule metrics, posterior quality and verdict for every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return quality_rules.judge(materialize(quality_rules.measure(docs).drop("text")))


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores by labelled neighbours; a third of the ids is held out.

    Labels are learned only from ids whose CRC-32 leaves no remainder of 1.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    labels = read_table(spark, tables_dir, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    chosen = labels.where("doc_id IS NOT NULL AND label IS NOT NULL").orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(
        quality_classifier.LABELLED_TEXTS)
    model = quality_classifier.fit_neighbours(docs.join(F.broadcast(chosen), "doc_id"), F.xxhash64("doc_id"))
    scored = quality_classifier.score_texts(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def personal_data_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact matches by kind, and all spans found, for every document.

    The counts and ``base_sha256`` cover the exact patterns alone; ``spans``
    has what the voters add too.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = materialize(docs.select("doc_id", personal_data.find_spans("text").alias("found")))
    kinds = F.array(*map(F.lit, personal_data.KINDS))
    exact = F.filter("found", lambda s: s["exact"] == 1)

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter(exact, lambda s: s["kind"] == kind)).cast("bigint")

    counts = [count(k).alias(f"n_{kind}") for k, kind in enumerate(personal_data.KINDS)]
    return found.select("doc_id", *counts, F.sha2(written(exact), 256).alias("base_sha256"),
                        written(personal_data.accepted(F.col("found"), personal_data.trusted_patterns(found))).alias("spans"))


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known licence texts and notices in the documents, one row for each."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return licenses.scan_licenses(docs, licenses.known_licenses(spark)).select("doc_id", "license_id", "line")


def linked_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near duplicates among all embeddings: links, component and survivor."""
    return embedding_duplicates.link_embeddings(read_table(spark, tables_dir, "embeddings"))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is held out.

    Labels are learned only from ids whose CRC-32 is no multiple of 5.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    labels = read_table(spark, tables_dir, "labels").where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    order = F.xxhash64("doc_id")
    chosen = [labels.where(F.col("doc_id").isNotNull() & (F.col("label") == y)).orderBy(order, "doc_id").limit(most)
              for y, most in toxicity.MOST_TEXTS.items()]
    net = toxicity.fit_toxicity(docs.join(F.broadcast(chosen[0].union(chosen[1])), "doc_id"), order)
    return toxicity.score_toxicity(docs, net).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
