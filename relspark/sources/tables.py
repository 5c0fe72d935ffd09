"""Declared schemas of the rental tables, with readers for batch and stream.

Every ``*_id`` column is ``bigint``; timestamps are wall-clock ``timestamp_ntz``;
money is ``decimal(4,2)`` or ``decimal(5,2)``. A column declared nullable may hold
NULL; every other column is declared NOT NULL, which ``check_domains`` enforces.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from relspark.session import is_folder

LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
BOOL = T.BooleanType()
BIN = T.BinaryType()
TS = T.TimestampNTZType()
DEC42 = T.DecimalType(4, 2)
DEC52 = T.DecimalType(5, 2)

FILM_TEXT_STRUCT = T.StructType([
    T.StructField("film_id", LONG), T.StructField("title", STR), T.StructField("description", STR)])


@dataclass(frozen=True)
class TableSpec:
    """A declared table: columns as (name, type, nullable) and its keys."""

    name: str
    columns: tuple
    primary_key: tuple
    unique_keys: tuple = ()
    max_length: dict = field(default_factory=dict)

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in self.columns])

    @property
    def column_names(self) -> list[str]:
        return [c[0] for c in self.columns]

    @property
    def not_null(self) -> list[str]:
        return [n for n, _, nullable in self.columns if not nullable]


def _spec(name, columns, primary_key, unique_keys=(), max_length=None):
    return TableSpec(name, tuple(columns), tuple(primary_key), tuple(tuple(k) for k in unique_keys),
                     dict(max_length or {}))


# Declared maximum lengths, in characters, of the text columns.
NAME_LEN = {"first_name": 45, "last_name": 45}

TABLE_SPECS: dict[str, TableSpec] = {
    "film": _spec("film", [
        ("film_id", LONG, False), ("title", STR, False), ("description", STR, True),
        ("release_year", INT, True), ("language_id", LONG, False), ("original_language_id", LONG, True),
        ("rental_duration", INT, False), ("rental_rate", DEC42, False), ("length", INT, True),
        ("replacement_cost", DEC52, False), ("rating", STR, True), ("special_features", STR, True),
        ("last_update", TS, False)], ["film_id"], max_length={"title": 128}),
    "film_changes": _spec("film_changes", [
        ("seq", LONG, False), ("op", STR, True), ("before", FILM_TEXT_STRUCT, True),
        ("after", FILM_TEXT_STRUCT, True), ("changed_at", TS, False)], ["seq"]),
    "actor": _spec("actor", [
        ("actor_id", LONG, False), ("first_name", STR, False), ("last_name", STR, False),
        ("last_update", TS, False)], ["actor_id"], max_length=NAME_LEN),
    "film_actor": _spec("film_actor", [
        ("actor_id", LONG, False), ("film_id", LONG, False), ("last_update", TS, False)],
        ["actor_id", "film_id"]),
    "film_category": _spec("film_category", [
        ("film_id", LONG, False), ("category_id", LONG, False), ("name", STR, False),
        ("last_update", TS, False)], ["film_id", "category_id"], max_length={"name": 25}),
    "inventory": _spec("inventory", [
        ("inventory_id", LONG, False), ("film_id", LONG, False), ("store_id", LONG, False),
        ("last_update", TS, False)], ["inventory_id"]),
    "renter": _spec("renter", [
        ("customer_id", LONG, False), ("store_id", LONG, False), ("first_name", STR, False),
        ("last_name", STR, False), ("email", STR, True), ("address_id", LONG, False),
        ("active", BOOL, False), ("create_date", TS, False), ("last_update", TS, True)],
        ["customer_id"], max_length={**NAME_LEN, "email": 50}),
    "address": _spec("address", [
        ("address_id", LONG, False), ("address", STR, False), ("address2", STR, True),
        ("district", STR, False), ("city_id", LONG, False), ("city", STR, False),
        ("country_id", LONG, False), ("country", STR, False), ("postal_code", STR, True),
        ("phone", STR, False), ("last_update", TS, False)], ["address_id"],
        max_length={"address": 50, "address2": 50, "city": 50, "country": 50, "district": 20,
                    "postal_code": 10, "phone": 20}),
    "store": _spec("store", [
        ("store_id", LONG, False), ("manager_staff_id", LONG, False), ("address_id", LONG, False),
        ("last_update", TS, False)], ["store_id"], unique_keys=[["manager_staff_id"]]),
    "staff": _spec("staff", [
        ("staff_id", LONG, False), ("first_name", STR, False), ("last_name", STR, False),
        ("address_id", LONG, False), ("picture", BIN, True), ("email", STR, True),
        ("store_id", LONG, False), ("active", BOOL, False), ("username", STR, False),
        ("password", STR, True), ("last_update", TS, False)], ["staff_id"],
        max_length={**NAME_LEN, "email": 50, "username": 16, "password": 40}),
    "rental": _spec("rental", [
        ("rental_id", LONG, False), ("rental_date", TS, False), ("inventory_id", LONG, False),
        ("customer_id", LONG, False), ("return_date", TS, True), ("staff_id", LONG, False),
        ("last_update", TS, False)], ["rental_id"],
        unique_keys=[["rental_date", "inventory_id", "customer_id"]]),
    "payment": _spec("payment", [
        ("payment_id", LONG, False), ("customer_id", LONG, False), ("staff_id", LONG, False),
        ("rental_id", LONG, True), ("amount", DEC52, False), ("payment_date", TS, False),
        ("last_update", TS, True)], ["payment_id"]),
}

# The eleven tables of the rental model proper (the change feed is not one of them).
RENTAL_TABLES = ["film", "actor", "film_actor", "film_category", "inventory", "renter",
                 "address", "store", "staff", "rental", "payment"]

# Declared references: (child table, child column, parent table, parent key column).
FOREIGN_KEYS = [
    ("film_actor", "actor_id", "actor", "actor_id"),
    ("film_actor", "film_id", "film", "film_id"),
    ("film_category", "film_id", "film", "film_id"),
    ("inventory", "film_id", "film", "film_id"),
    ("inventory", "store_id", "store", "store_id"),
    ("renter", "store_id", "store", "store_id"),
    ("staff", "store_id", "store", "store_id"),
    ("renter", "address_id", "address", "address_id"),
    ("staff", "address_id", "address", "address_id"),
    ("store", "address_id", "address", "address_id"),
    ("store", "manager_staff_id", "staff", "staff_id"),
    ("rental", "staff_id", "staff", "staff_id"),
    ("payment", "staff_id", "staff", "staff_id"),
    ("rental", "inventory_id", "inventory", "inventory_id"),
    ("rental", "customer_id", "renter", "customer_id"),
    ("payment", "customer_id", "renter", "customer_id"),
    ("payment", "rental_id", "rental", "rental_id"),
]


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table from ``base_dir`` with its declared schema (no inference pass)."""
    spec = TABLE_SPECS.get(name)
    reader = spark.read
    if spec is not None:
        reader = reader.schema(spec.schema)
    return reader.parquet(table_path(base_dir, name))


def read_stream(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None,
                schema: T.StructType | None = None) -> DataFrame:
    """Read a table as a file stream.

    A table stored as a folder is watched for new part files. Otherwise the source watches ``base_dir`` and takes the files named ``<name>.parquet`` or
    ``<name>-<part>.parquet`` there, so new deliveries can be dropped in as new files.
    """
    reader = spark.readStream.schema(schema or TABLE_SPECS[name].schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_folder(spark, table_path(base_dir, name)):
        return reader.parquet(table_path(base_dir, name))
    return reader.option("pathGlobFilter", f"{{{name}.parquet,{name}-*.parquet}}").parquet(base_dir)


class RentalTables:
    """Lazily read rental tables from one folder; each table is read once per instance.

    Reusing the same DataFrame object lets Spark reuse scans and exchanges when a
    plan mentions a table twice.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base_dir, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]
