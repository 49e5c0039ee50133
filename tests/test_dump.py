"""Dumps written and read back, cut into splits of any size."""

from __future__ import annotations

from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from regshift import schemas
from regshift.session import fresh_folder
from regshift.sources import dump

#: Made-up values that look like parts of a dump, or hold what the format escapes.
ODD = [None, "", "\\N", "\\.", "COPY marca (id, nombre) FROM stdin;", "a\tb\nc\rd\be\ff\vg\\h", "\\\\t", "\\t", " é ñ 日本 ", "\\", "x\\"]


@pytest.fixture(scope="module")
def tables(spark):
    people = [(o, "n", None, o, "x" * 30, date(2015, 8, i % 28 + 1), None, i) for i, o in enumerate(ODD * 12)]
    return {
        "usuario": spark.createDataFrame(people, schemas.USUARIO),
        "marca": spark.createDataFrame([], schemas.MARCA),
        "estado": spark.createDataFrame(list(enumerate(ODD)), schemas.ESTADO),
    }


def _rows(df) -> Counter:
    return Counter(map(tuple, df.collect()))


@pytest.mark.parametrize("split", [64, 700, 5_000, 10_000_000])
def test_dump_reads_back_equal_however_it_is_split(spark, tables, split):
    path = fresh_folder(spark, "dump")
    dump.write_dump(tables, dump.data_lines(tables), path, one_file=True)
    settings = {"spark.sql.files.maxPartitionBytes": str(split), "spark.sql.files.openCostInBytes": "1"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        lines = dump.read_dump(spark, path)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    for name, table in tables.items():
        assert _rows(dump.restore_table(lines, name, schemas.TABLES[name])) == _rows(table)


def test_one_file_is_written_without_sorting_in_one_task(spark):
    rows = spark.range(0, 5000, 1, 7).select((F.col("id") * 7919 % 5000).alias("n")).repartition(7).orderBy("n")
    part = dump.in_one_part(rows)
    plan = part._jdf.queryExecution().executedPlan().toString()
    assert "Sort" not in plan and "Exchange" not in plan
    assert part.rdd.getNumPartitions() == 1
    assert [row.n for row in part.collect()] == list(range(5000))


def test_text_between_sections_and_other_column_order(spark):
    path = fresh_folder(spark, "dump")
    text = ["-- made-up dump", "COPY other (v) FROM stdin;", "COPY public.marca (id, nombre) FROM stdin;", "\\.", "SET x = 1;", "",
            'COPY public."marca" (nombre, id) FROM stdin;', "Acme\t1", "\\N\t2", "\\.", "3\tleft out"]
    spark.createDataFrame([(line,) for line in text], "line string").coalesce(1).write.text(path)
    lines = dump.read_dump(spark, path)
    assert _rows(dump.restore_table(lines, "marca", schemas.MARCA)) == Counter([(1, "Acme"), (2, None)])
    assert [row.line for row in lines.where("table_name = 'other'").collect()] == ["COPY public.marca (id, nombre) FROM stdin;"]


def test_script_in_several_files_keeps_order_and_sets_sequences(spark, tables):
    path = fresh_folder(spark, "script")
    scripted = {name: tables[name] for name in ("marca", "estado")}
    rows = dump.data_lines(scripted)
    dump.write_dump(scripted, rows, path, sequences=True)
    text = [row.value for row in spark.read.option("lineSep", "\n").text(path).orderBy("_metadata.file_path").collect()]
    assert text[:4] == ["COPY marca (id, nombre) FROM stdin;", "\\.", "SELECT setval('marca_id_seq', 1, false);", "COPY estado (id, nombre) FROM stdin;"]
    assert text[4:-2] == [row.line for row in rows.orderBy("position").collect()]
    assert text[-1] == f"SELECT setval('estado_id_seq', {len(ODD) - 1}, true);"
    assert _rows(dump.restore_table(dump.read_dump(spark, path), "estado", schemas.ESTADO)) == _rows(tables["estado"])


def test_restored_tables_read_their_own_part_of_the_dump(spark, tables):
    path, folder = fresh_folder(spark, "dump"), fresh_folder(spark, "restored")
    # Made-up sections: one table comes twice, with another one between, and one isn't there.
    people = [row.line for row in dump.data_lines({"usuario": tables["usuario"]}).collect()] * 40
    text = ["COPY marca (id, nombre) FROM stdin;", "1\tfirst", "\\.", f"COPY usuario ({', '.join(schemas.USUARIO.names)}) FROM stdin;", *people, "\\.",
            "COPY marca (nombre, id) FROM stdin;", "last\t2", "\\."]
    spark.createDataFrame([(line,) for line in text], "line string").coalesce(1).write.text(path)
    dump.restore_dump(spark, path, {name: schemas.TABLES[name] for name in ("usuario", "marca", "estado")}, folder)
    found = {name: _rows(spark.read.parquet(f"{folder}/{name}.parquet")) for name in ("usuario", "marca", "estado")}
    assert found == {"usuario": Counter({row: n * 40 for row, n in _rows(tables["usuario"]).items()}), "marca": Counter([(1, "first"), (2, "last")]), "estado": Counter()}

    lines = dump.read_dump(spark, path)
    assert lines.where("table_name = 'usuario'").select("block").distinct().count() > 1
    assert "EqualTo(block,1)" in lines.where("block = 1")._jdf.queryExecution().executedPlan().toString()
