"""Tables written as text and restored from it keep every value."""

import os
import uuid

import pytest

from relspark.plans import text_dump
from relspark.plans.text_dump import restore_table, restore_text_dump, write_text_dump
from relspark.sources.tables import RENTAL_TABLES, TABLE_SPECS


@pytest.fixture
def database(spark, tmp_path):
    name = "restored_" + uuid.uuid4().hex[:8]
    spark.sql(f"CREATE DATABASE {name} LOCATION '{tmp_path}/{name}'")
    return name


def test_restored_tables_equal_the_originals(spark, odd_dir, database, tmp_path):
    write_text_dump(spark, odd_dir, str(tmp_path / "dump"))
    columns = restore_text_dump(spark, str(tmp_path / "dump"), database).collect()
    assert len(columns) == sum(len(TABLE_SPECS[t].columns) for t in RENTAL_TABLES)
    for name in RENTAL_TABLES:
        old, new = spark.read.parquet(os.path.join(odd_dir, f"{name}.parquet")), spark.table(f"{database}.{name}")
        assert [(f.name, f.dataType) for f in old.schema] == [(f.name, f.dataType) for f in new.schema]
        assert sorted(old.collect(), key=str) == sorted(new.collect(), key=str)


def test_awkward_text_survives(spark, database, tmp_path):
    # Made-up names that look like escapes, NULL marks or line ends.
    names = ["", " a ", "\\N", "\\", "\\\\n", "a\\\tb", "line\r\nbreak\n", '"x", y', "é\\t", None, " "]
    schema = TABLE_SPECS["actor"].schema
    rows = spark.createDataFrame(list(enumerate(names)), "actor_id long, first_name string") \
        .selectExpr("actor_id", "first_name", "first_name AS last_name", "TIMESTAMP_NTZ'2024-01-02 03:04:05.000006' AS last_update")
    assert rows.columns == schema.fieldNames()
    rows.write.parquet(str(tmp_path / "in" / "actor.parquet"))
    write_text_dump(spark, str(tmp_path / "in"), str(tmp_path / "dump"), ["actor"])
    restored = restore_table(spark, str(tmp_path / "dump"), "actor", database)
    assert {r.actor_id: r.first_name for r in restored.collect()} == dict(enumerate(names))


@pytest.mark.parametrize("line", ["x\tA\tB\t2024-01-02 03:04:05", "1.5\tA\tB\t2024-01-02 03:04:05", "1\tA\tB\t2024-13-02 03:04:05",
                                  "1\tA\tB\t2024-01-02 03:04:05+02:00", "1\tA\tB"])
def test_a_value_that_does_not_fit_fails(spark, database, tmp_path, line):
    (tmp_path / "dump" / "actor").mkdir(parents=True)
    (tmp_path / "dump" / "actor" / "part.txt").write_text(line + "\n")
    with pytest.raises(Exception, match="is no |has not "):
        restore_table(spark, str(tmp_path / "dump"), "actor", database)


@pytest.mark.parametrize("few", [0, 3, 1000])
def test_distinct_values_are_counted_exactly_with_many_or_few(spark, monkeypatch, few):
    monkeypatch.setattr(text_dump, "FEW_VALUES", few)
    table = spark.range(500).selectExpr("id", "CAST(id % 7 AS string) AS s", "IF(id % 2 = 0, encode(CAST(id % 4 AS string), 'UTF-8'), NULL) AS b",
                                        "CAST(id % 90 AS decimal(5,2)) / 4 AS d", "CAST(NULL AS string) AS n")
    found = {r.column_name: (r.row_count, r.null_count, r.distinct_count, r.total_bytes) for r in text_dump.profile_columns(table, "t").collect()}
    assert found == {"id": (500, 0, 500, None), "s": (500, 0, 7, 500), "b": (500, 250, 2, 250), "d": (500, 0, 90, None), "n": (500, 500, 0, 0)}
