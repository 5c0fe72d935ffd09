r"""Write tables as text, and restore them from it into typed catalog tables.

A dump has one folder a table and one line a row, with tabs between the values. ``\N`` is
NULL; backslash, tab, line feed and carriage return are written as ``\\``, ``\t``, ``\n``
and ``\r``; binary values are ``\\x`` and hex digits. Databases write and read such files,
and no value spans two lines, so that Spark can split large files.
"""

from __future__ import annotations

import functools
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relspark.operators.aggregates import gather
from relspark.sources.tables import RENTAL_TABLES, TABLE_SPECS, RentalTables

TABLES_AT_ONCE = 4
#: Up to so many distinct values of a column fit in any task.
FEW_VALUES = 50_000
ESCAPES = {"\t": "\\t", "\n": "\\n", "\r": "\\r"}
MOMENT = r"^\d{4,6}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?$"


def _written(field: T.StructField) -> Column:
    value = F.col(field.name)
    text = F.concat(F.lit("\\x"), F.lower(F.hex(value))) if isinstance(field.dataType, T.BinaryType) else value.cast("string")
    for plain, escaped in {"\\": "\\\\", **ESCAPES}.items():
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return F.coalesce(text, F.lit("\\N"))


def _read(text: Column, field: T.StructField) -> Column:
    """The value that ``text`` stands for; one that doesn't fit the field's type fails the job."""
    def unescape(part: Column) -> Column:
        return functools.reduce(lambda t, e: F.replace(t, F.lit(e[1]), F.lit(e[0])), ESCAPES.items(), part)
    # Pairs of backslashes are taken out first, so that the letter after one isn't read as an escape.
    plain = F.array_join(F.transform(F.split(text, r"\\\\"), unescape), "\\")
    kind = field.dataType
    if isinstance(kind, T.StringType):
        value, fits = plain, F.lit(True)
    elif isinstance(kind, T.BinaryType):
        value, fits = F.unhex(F.substring(plain, 3, 1 << 30)), plain.startswith("\\x")
    else:
        value, fits = plain.try_cast(kind), F.lit(True)
        if isinstance(kind, T.DecimalType):
            fits = plain.try_cast("decimal(38,18)") == value
        elif isinstance(kind, T.TimestampNTZType):
            fits = plain.rlike(MOMENT)
    wrong = F.raise_error(F.concat(F.lit(f"{field.name} is no {kind.simpleString()}: "), plain))
    return F.when(text == "\\N", F.lit(None)).when(fits & value.isNotNull(), value).otherwise(wrong).cast(kind).alias(field.name)


def write_text_dump(spark: SparkSession, base_dir: str, out_dir: str, tables: list[str] = RENTAL_TABLES) -> None:
    """Write tables of ``base_dir`` as text below ``out_dir``, which must not hold them yet."""
    db = RentalTables(spark, base_dir)

    def write(name: str) -> None:
        db[name].select(F.concat_ws("\t", *[_written(f) for f in TABLE_SPECS[name].schema])).write.text(f"{out_dir}/{name}")

    with ThreadPoolExecutor(TABLES_AT_ONCE) as pool:
        list(pool.map(write, tables))


def restore_table(spark: SparkSession, dump_dir: str, name: str, database: str) -> DataFrame:
    """Create the catalog table ``database.name`` with its declared types and load it from the dump's text."""
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in TABLE_SPECS[name].schema])
    cells = F.split("value", "\t")
    lines = spark.read.text(f"{dump_dir}/{name}", lineSep="\n").select(
        F.when(F.size(cells) == len(schema), cells).otherwise(F.raise_error(F.lit(f"{name}: a line has not {len(schema)} values"))).alias("cells"))
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    spark.sql(f"CREATE TABLE `{database}`.`{name}` ({columns}) USING parquet")
    lines.select(*[_read(F.col("cells")[i], f) for i, f in enumerate(schema)]).write.insertInto(f"`{database}`.`{name}`")
    return spark.table(f"`{database}`.`{name}`")


def distinct_counts(table: DataFrame, about: list[int]) -> DataFrame:
    """Position and exact number of distinct non-NULL values of each column that has any.

    ``about`` gives each column's approximate number. Columns with few values lose most repeats before the shuffle;
    the values of the others are dealt out first, so that no task has to hold many.
    """
    def values(chosen: list[int]) -> DataFrame:
        fields = [(i, table.schema[i - 1]) for i in chosen]
        cells = [F.struct(F.lit(i).alias("position"), (F.hex(f.name) if isinstance(f.dataType, T.BinaryType) else
                                                       F.col(f.name).cast("string")).alias("value")) for i, f in fields]
        return table.select(F.inline(F.array(*cells))).filter(F.col("value").isNotNull())

    few = [i for i, n in enumerate(about, 1) if n <= FEW_VALUES]
    many = [i for i, n in enumerate(about, 1) if n > FEW_VALUES]
    found = [values(few).distinct()] if few else []
    if many:
        found.append(gather(values(many), sum(about[i - 1] for i in many), "position", "value").distinct())
    return functools.reduce(DataFrame.unionByName, [f.groupBy("position").agg(F.count(F.lit(1)).alias("distinct_count")) for f in found])


def profile_columns(table: DataFrame, name: str) -> DataFrame:
    """One row a column: its place and type, and the number of rows, NULLs, distinct values and bytes of text."""
    def measures(f: T.StructField) -> Column:
        sized = isinstance(f.dataType, (T.StringType, T.BinaryType))
        size = F.coalesce(F.sum(F.octet_length(f.name)), F.lit(0)) if sized else F.lit(None)
        return F.struct(F.count(F.lit(1)), F.count(F.lit(1)) - F.count(f.name), size.cast("long"), F.approx_count_distinct(f.name))
    found = table.agg(*[measures(f) for f in table.schema]).first()
    columns = [(name, f.name, i, f.dataType.simpleString(), *m[:3]) for i, (f, m) in enumerate(zip(table.schema, found), 1)]
    known = table.sparkSession.createDataFrame(
        columns, "table_name string, column_name string, position int, data_type string, row_count long, null_count long, total_bytes long")
    return known.join(distinct_counts(table, [m[3] for m in found]), "position", "left").select(
        "table_name", "column_name", "position", "data_type", "row_count", "null_count",
        F.coalesce("distinct_count", F.lit(0)).alias("distinct_count"), "total_bytes")


def restore_text_dump(spark: SparkSession, dump_dir: str, database: str, tables: list[str] = RENTAL_TABLES) -> DataFrame:
    """Restore a dump into new tables of an existing catalog ``database``, and profile what was restored."""
    with ThreadPoolExecutor(TABLES_AT_ONCE) as pool:
        profiles = list(pool.map(lambda name: profile_columns(restore_table(spark, dump_dir, name, database), name), tables))
    return functools.reduce(DataFrame.unionByName, profiles)
