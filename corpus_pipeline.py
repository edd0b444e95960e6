"""From raw documents to a tokenised training corpus.

Every stage takes (spark, docs, tables_dir) and works on all documents that
the stage before it left; ``run`` writes each result as Parquet and hands it
to the next.  All stages but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftscope.llm import bpe, mixing, near_duplicates, personal_data, quality_rules
from driftscope.session import work_dir
from driftscope.sources.tables import read_table

#: Weights of the sources, in turn by name.
SOURCE_WEIGHTS = (5, 2, 1)


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return quality_rules.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by its kind and count the characters again."""
    return personal_data.redact(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each source's share: leave documents out, or repeat them."""
    return mixing.draw_mix(docs, SOURCE_WEIGHTS)


def encode_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document."""
    path = bpe.tokenizer_path("word_bpe_49k.json")
    return bpe.encode_texts(docs, path).select("doc_id", "source", "token_ids", F.size("token_ids").alias("n_tokens"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("source mix", mix_sources),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``."""
    docs, folder = read_table(spark, tables_dir, "documents"), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
