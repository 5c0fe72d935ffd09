"""Load deliveries that arrive as text, setting aside what can't be used instead of failing.

Payments come as lines of CSV or JSON, sign-ups as JSON messages whose fields vary.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relspark.session import fresh_path
from relspark.sources.tables import FOREIGN_KEYS, TABLE_SPECS, RentalTables, TableSpec

#: A date with an optional time of day, whose parts may lack leading zeros.
MOMENT = r"^\d{4}-\d{1,2}-\d{1,2}( \d{1,2}:\d{1,2}:\d{1,2}(\.\d{1,6})?)?$"
BROKEN = "_broken"


def typed(text: Column, kind: T.DataType) -> Column:
    """The value that a text stands for; NULL if it doesn't fit the type exactly."""
    value = F.trim(text).try_cast(kind)
    if isinstance(kind, T.TimestampNTZType):
        return F.when(F.trim(text).rlike(MOMENT), value)
    if isinstance(kind, T.DecimalType):
        return F.when(F.trim(text).try_cast("decimal(38,18)") == value, value)
    return text if isinstance(kind, T.StringType) else value


def parse_lines(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """line, reason and the table's columns, from lines of CSV (values in the order of the columns) or of JSON objects.

    The reason is 'malformed' for a line that is neither whole CSV nor whole JSON, 'value' for a value that doesn't fit its column,
    'missing' for a column that may not be NULL, and else NULL. An empty CSV value is NULL.
    """
    texts = ", ".join(f"{c} string" for c in (*spec.column_names, BROKEN))
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": BROKEN}
    found = F.when(F.ltrim("line").startswith("{"), F.from_json("line", texts, options)).otherwise(F.from_csv(F.col("line"), texts, options))
    rows = lines.select("line", found.alias("found")).select(
        "line", "found", *[typed(F.col(f"found.{name}"), kind).alias(name) for name, kind, _ in spec.columns])
    unfit = reduce(or_, [F.col(f"found.{c}").isNotNull() & F.col(c).isNull() for c in spec.column_names])
    missing = reduce(or_, [F.col(c).isNull() for c in spec.not_null])
    broken = (F.trim("line") == "") | F.col("found").isNull() | F.col(f"found.{BROKEN}").isNotNull()
    reason = F.when(broken, "malformed").when(unfit, "value").when(missing, "missing")
    return rows.select("line", reason.alias("reason"), *spec.column_names)


def without_parent(rows: DataFrame, db: RentalTables, table: str) -> DataFrame:
    """Rows of ``table`` with the reason 'reference' where they have none yet and a declared reference names no row."""
    for i, (child, column, parent, key) in enumerate(FOREIGN_KEYS):
        if child == table:
            there = db[parent].select(F.col(key).alias(column)).distinct().withColumn(f"_there{i}", F.lit(True))
            rows = rows.join(there, column, "left").withColumn("reason", F.coalesce("reason", F.when(
                F.col(column).isNotNull() & F.col(f"_there{i}").isNull(), "reference"))).drop(f"_there{i}")
    return rows


def load_payment_files(spark: SparkSession, delivery_dir: str, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the payments of all text files in a folder; one row per line, with a reason if it can't be used.

    Sound payments are written as a typed table, ``payment``; the other lines as they came, with their reason, to
    ``rejected``. In the result their payment columns are NULL.
    """
    out, spec = out_dir or fresh_path(spark, "payment-files"), TABLE_SPECS["payment"]
    lines = spark.read.text(delivery_dir, recursiveFileLookup=True).withColumnRenamed("value", "line")
    rows = without_parent(parse_lines(lines, spec), RentalTables(spark, base_dir), "payment")
    rows.write.parquet(f"{out}/lines")
    rows = spark.read.parquet(f"{out}/lines")
    rows.filter("reason IS NULL").select(*spec.column_names).write.parquet(f"{out}/payment")
    rows.filter("reason IS NOT NULL").select("line", "reason").write.parquet(f"{out}/rejected")
    return rows.select(*[F.when(F.col("reason").isNull(), F.col(c)).alias(c) for c in spec.column_names], "reason")


def apply_signups(spark: SparkSession, messages_dir: str, renters: DataFrame, now: str = "2025-02-01 00:00:00",
                  out_dir: str | None = None) -> DataFrame:
    """Add people who signed up through JSON messages to the renter table; returns the written table.

    A field that a message leaves out takes its default: no email, active, and last_update ``now``. A field that is
    there keeps its value, also an explicit null. A customer_id that is known already, from the table or from
    an equal message, isn't added again, so messages may be applied any number of times. Lines that are no JSON, and people
    without a value that the table needs, are written to ``rejected``.
    """
    spec, out = TABLE_SPECS["renter"], out_dir or fresh_path(spark, "signups")
    defaults = {"active": F.lit(True), "last_update": F.lit(now).cast("timestamp_ntz")}

    def field(name: str, kind: T.DataType) -> Column:
        value = typed(F.try_variant_get("message", f"$.{name}", "string"), kind)
        there = F.array_contains(F.json_object_keys("line"), name)
        return F.when(there, value).otherwise(defaults.get(name, F.lit(None))).cast(kind).alias(name)

    said = spark.read.text(messages_dir, recursiveFileLookup=True).select(F.col("value").alias("line"), F.try_parse_json("value").alias("message"))
    people = said.select("line", *[field(name, kind) for name, kind, _ in spec.columns])
    # An explicit null in "active" is kept, as the message said so.
    needed = [c for c in spec.not_null if c not in defaults]
    lacking = reduce(or_, [F.col(c).isNull() for c in needed])
    people.filter(lacking).select("line").write.text(f"{out}/rejected")
    rest = [c for c in spec.column_names if c != "customer_id"]
    first = people.filter(~lacking).groupBy("customer_id").agg(F.min(F.struct(*rest)).alias("row"))
    new = first.select("customer_id", "row.*").join(renters.select("customer_id"), "customer_id", "left_anti")
    renters.select(*spec.column_names).unionByName(new).write.parquet(f"{out}/renter")
    return spark.read.parquet(f"{out}/renter")
