"""Shared bits of the corpus operators: reading the documents table and word boundaries."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import relspark
from relspark.sources.tables import table_path

#: ASCII white space (space, tab, line feed, vertical tab, form feed, carriage return) as a regex class body.
BLANK = r"\x20\x09-\x0D"


def read_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents table: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(table_path(base_dir, "documents"))


def whole_text(column: str = "text") -> Column:
    """The text, with NULL as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


SHIPPED: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Send this package to the executors' Python workers, once a session, so that it needn't be installed there."""
    if (session := spark.sparkContext.applicationId) in SHIPPED:
        return
    top = os.path.dirname(os.path.abspath(relspark.__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="relspark-"), "relspark.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as out:
        for folder, _, names in os.walk(top):
            for name in names:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    out.write(path, os.path.relpath(path, os.path.dirname(top)))
    spark.sparkContext.addPyFile(archive)
    SHIPPED.add(session)
