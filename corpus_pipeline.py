"""A corpus from raw documents to token ids: the stages and their order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from relspark.llm.corpus import read_documents
from relspark.llm.exact_dedup import drop_copies
from relspark.llm.language import keep_identified
from relspark.llm.mixing import mix
from relspark.llm.near_dedup import drop_near_copies
from relspark.llm.sentence_pieces import piece_ids
from relspark.session import fresh_path


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is in no language known from the labelled ones."""
    return keep_identified(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of texts that are equal but for white space."""
    return drop_copies(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of near copies."""
    return drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's words as often as its weight asks."""
    return mix(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn the texts into piece ids."""
    return piece_ids(docs)


STAGES = [("language", identify_language), ("exact duplicates", exact_dedup), ("near duplicates", near_dedup),
          ("mix", mix_sources), ("pieces", encode)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents table, each to the written result of the one before."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        path = fresh_path(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
