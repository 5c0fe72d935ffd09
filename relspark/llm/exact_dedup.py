"""Exact duplicates by content-defined chunks.

A text, without its white space, is cut where its content says so: after the first
punctuation mark past a least length. Texts that share a passage therefore share
chunks. Each distinct chunk gets an identifier that is verified against its content,
and a text's recipe is its list of identifiers. Equal recipes are equal texts, so
only recipes are compared and grouped, while a long text's content moves once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relspark.llm.corpus import BLANK, read_documents, whole_text
from relspark.operators.aggregates import join_groups
from relspark.session import checkpoint_root

#: A chunk ends with the first punctuation mark after 1,024 characters, after 8,192, or with the text.
CHUNK = r"(?s).{1024,8191}?\p{IsPunctuation}|.{1,8192}"


def normalised(text: Column) -> Column:
    """The text without ASCII white space."""
    return F.regexp_replace(text, f"[{BLANK}]+", "")


def chunks(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def chunk_id(chunk: Column) -> Column:
    return F.unhex(F.sha2(chunk, 256))


def verify_chunks(texts: DataFrame, column: str) -> None:
    """Compare the content of all chunks that share an identifier; raise if any differ."""
    chunk = texts.select(F.explode(chunks(F.col(column))).alias("chunk"))
    dictionary = chunk.select(chunk_id(F.col("chunk")).alias("id"), "chunk").distinct()
    if not dictionary.groupBy("id").count().filter("count > 1").isEmpty():
        raise ValueError("two different chunks share an identifier; their documents can't be told apart")


def group_copies(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per document with the group of equal texts that it belongs to.

    Returns doc_id, keep_id (of the document that stays), group_size, kept, text_sha256 and
    row_hash. The longest original text stays, then the smallest id (NULL ids last). NULL counts
    as the empty text. Of rows that are alike in every column one is kept.
    """
    checkpoint_root(docs.sparkSession)
    source = docs.select(F.col(doc_id).alias("doc_id"), whole_text(text).alias("text"), row_hash(docs).alias("row_hash"))
    bare = source.select("doc_id", "row_hash", F.length("text").alias("size"), normalised(F.col("text")).alias("bare"))
    verify_chunks(bare, "bare")
    recipes = bare.select("doc_id", "row_hash", "size", F.sha2("bare", 256).alias("text_sha256"),
                          F.transform(chunks(F.col("bare")), chunk_id).alias("recipe")).checkpoint()
    alike = recipes.groupBy("recipe", "doc_id", "size", "row_hash").agg(F.count("*").alias("n"))
    best = F.min(F.struct(-F.col("size"), F.col("doc_id").isNull(), "doc_id", "row_hash", "n"))
    groups = alike.groupBy("recipe").agg(F.sum("n").alias("group_size"), best.alias("best"))
    joined = join_groups(recipes, "recipe", groups, "group_size").select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
        (F.col("row_hash") == F.col("best.row_hash")).alias("kept"), "text_sha256", "row_hash",
        ((F.col("row_hash") == F.col("best.row_hash")) & (F.col("best.n") > 1)).alias("repeated"))
    first = F.row_number().over(Window.partitionBy("row_hash", "text_sha256").orderBy("doc_id")) == 1
    repeats = joined.filter("repeated").withColumn("kept", first)
    return joined.filter("not repeated").unionByName(repeats).drop("repeated")


def row_hash(docs: DataFrame) -> Column:
    """128 bits that tell rows apart that share an id. Columns with maps, which have no order, don't count."""
    columns = [F.col(f"`{c}`") for c, kind in docs.dtypes if "map<" not in kind]
    return F.struct(F.xxhash64(*columns).alias("a"), F.xxhash64(F.lit("b"), *columns).alias("b"))


def free_name(docs: DataFrame, name: str) -> str:
    """A column name that the table doesn't have."""
    while name.lower() in map(str.lower, docs.columns):
        name += "_"
    return name


def duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of equal texts of every document."""
    return group_copies(read_documents(spark, base_dir)).drop("row_hash")


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents with one of each group of equal texts, all columns as they are."""
    row, nth = free_name(docs, "_row_hash"), free_name(docs, "_nth")
    stay = group_copies(docs).filter("kept").select(F.col("row_hash").alias(row))
    rows = docs.withColumn(row, row_hash(docs)).join(stay, row, "left_semi")
    alike = Window.partitionBy(row).orderBy(F.lit(0))  # rows alike in every column; usually one
    return rows.withColumn(nth, F.row_number().over(alike)).filter(F.col(nth) == 1).drop(nth, row)
