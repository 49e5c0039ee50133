"""Whole databases as plain text: dumps as PostgreSQL writes them, read and written in parallel.

A table is a section of the text: a ``COPY table (columns) FROM stdin;`` line, a data line for
each row, and ``\\.`` at the end. Spark reads a large file in splits, and a split may begin
anywhere in a section. So each split is marked on its own first, as if it began between sections,
with a note of the lines for which that matters. Then the section that is open at the end
of a split is carried on to the next ones, over a table of one row for each split.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regshift.functions.copy_text import copy_fields, copy_line
from regshift.operators.keys import assign_dense_ids
from regshift.session import checkpoint_root, saved

SECTION_END = "\\."
_HEADER = r'^COPY (?:\S+\.)?"?([^\s".]+)"? \((.*)\) FROM stdin;$'
_MARKED = "file string, start long, section string, carried boolean, ended boolean, line string"


def _mark_sections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each line with the header of its section, and one row without a line at the end of each split.

    ``carried`` lines come before the first end mark of their split: if a section is open
    where the split begins, they belong to that one. Lines that belong to none are left out.
    """
    split, section, ended = None, None, False
    for batch in batches:
        line, file, start = (batch.column(c) for c in ("line", "file", "start"))
        header = pc.and_(pc.starts_with(line, "COPY "), pc.ends_with(line, " FROM stdin;"))
        marks = np.flatnonzero(pc.or_(header, pc.equal(line, SECTION_END)).to_numpy(zero_copy_only=False))
        begins = np.flatnonzero(np.diff(start.to_numpy())) + 1 if len(start) else []
        files = file.dictionary_encode().indices.to_numpy()
        begins = np.union1d(begins, np.flatnonzero(np.diff(files)) + 1).astype(int)
        parts: list[pa.RecordBatch] = []

        def add(first: int, end: int, batch: pa.RecordBatch = batch, parts: list[pa.RecordBatch] = parts) -> None:
            if first < end and (section is not None or not ended):
                parts.append(_rows(*split, section, not ended, None, batch.column("line").slice(first, end - first)))

        for first, end in zip([0, *begins], [*begins, batch.num_rows], strict=True):
            if first == end:
                continue
            here = file[first].as_py(), start[first].as_py()
            if here != split:
                if split:
                    yield _rows(*split, section, None, ended, pa.nulls(1, pa.string()))
                split, section, ended = here, None, False
            at = first
            for mark in marks[(marks >= first) & (marks < end)].tolist():
                text = line[mark].as_py()
                if text != SECTION_END and section is not None:
                    continue  # a value that looks like a header
                add(at, mark)
                at = mark + 1
                if text == SECTION_END:
                    section, ended = None, True
                else:
                    add(mark, at)  # a row of the section that may be open from before
                    section = text
            add(at, end)
        yield from parts
    if split:
        yield _rows(*split, section, None, ended, pa.nulls(1, pa.string()))


def _rows(file: str, start: int, section: str | None, carried: bool | None, ended: bool | None, lines: pa.Array) -> pa.RecordBatch:
    n, kinds = len(lines), (pa.string(), pa.int64(), pa.string(), pa.bool_(), pa.bool_())
    constant = [pa.repeat(pa.scalar(value, kind), n) for value, kind in zip((file, start, section, carried, ended), kinds, strict=True)]
    return pa.RecordBatch.from_arrays([*constant, lines], ["file", "start", "section", "carried", "ended", "line"])


def read_dump(spark: SparkSession, path: str) -> DataFrame:
    """(table_name, columns, line, block) of every data line of a dump: one file, or a folder whose files follow each other by name.

    Lines outside sections are left out. The lines are written to the checkpoint folder once, so
    that a later pass can't cut the file into other splits. ``block`` numbers them there by the
    thousand: a filter on it reads only that part.
    """
    text = spark.read.option("lineSep", "\n").text(path).select(
        F.col("value").alias("line"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
    marked = saved(text.mapInArrow(_mark_sections, _MARKED).withColumns({
        "table_name": F.regexp_extract("section", _HEADER, 1), "block": F.shiftright(F.monotonically_increasing_id(), 10)}))
    in_order = Window.orderBy("file", "start")
    splits = marked.where("line IS NULL").withColumn("since", F.count_if("ended").over(in_order))
    # After an end mark nothing is open until the next header.
    still_open = F.first("section", ignorenulls=True).over(Window.partitionBy("since").orderBy("file", "start"))
    before = saved(splits.withColumn("open", still_open).select("file", "start", F.lag("open").over(in_order).alias("open")).where("open IS NOT NULL"))
    before = before.withColumn("open_table", F.regexp_extract("open", _HEADER, 1))
    goes_on = F.col("carried") & F.col("open").isNotNull()
    lines = marked.where("carried IS NOT NULL").join(before, ["file", "start"], "left").withColumns({
        "section": F.when(goes_on, F.col("open")).otherwise(F.col("section")),
        "table_name": F.when(goes_on, F.col("open_table")).otherwise(F.col("table_name"))}).where("table_name IS NOT NULL")
    return lines.select("table_name", F.split(F.replace(F.regexp_extract("section", _HEADER, 2), F.lit('"')), ", ").alias("columns"), "line", "block")


def restore_table(lines: DataFrame, table: str, schema: T.StructType) -> DataFrame:
    """One table of a dump with its declared columns and types, in whatever order the dump has them."""
    fields = lines.where(F.col("table_name") == table).select("columns", copy_fields(F.col("line")).alias("fields"))
    return fields.select(*(F.get("fields", F.array_position("columns", f.name).cast("int") - 1).cast(f.dataType).alias(f.name) for f in schema))


def restore_dump(spark: SparkSession, path: str, schemas: Mapping[str, T.StructType], folder: str) -> str:
    """Restore the tables that ``schemas`` names into a snapshot folder, which every job can then read."""
    lines = read_dump(spark, path)
    # A table's lines lie together, so each table reads from its first to its last line only.
    ends = lines.groupBy("table_name").agg(F.min("block"), F.max("block"))
    span = {table: (first, last) for table, first, last in ends.where(F.col("table_name").isin(*schemas)).collect()}
    for table, schema in schemas.items():
        own = lines.where(F.col("block").between(*span.get(table, (-1, -1))))
        restore_table(own, table, schema).write.parquet(f"{folder}/{table}.parquet")
    return folder


def data_lines(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(position, table_no, table_name, line): all rows, numbered from 1 through the tables in the order given.

    Within a table rows are ordered by ``id`` if it has one, and by their text.
    """
    rows = None
    for number, (name, table) in enumerate(tables.items()):
        key = F.col("id").cast("long") if "id" in table.columns else F.lit(None).cast("long")
        part = table.select(F.lit(number).alias("table_no"), key.alias("key"), F.lit(name).alias("table_name"), copy_line(*(table[c] for c in table.columns)).alias("line"))
        rows = part if rows is None else rows.union(part)
    return assign_dense_ids(rows, ["table_no", F.asc_nulls_first("key"), "line"], "position").select("position", "table_no", "table_name", "line")


def in_one_part(rows: DataFrame) -> DataFrame:
    """``rows`` in their order as a single partition.

    Many tasks sort them first and keep the result, so the one task that reads it passes rows on and holds none.
    """
    checkpoint_root(rows.sparkSession)
    return rows.checkpoint().coalesce(1)


def write_dump(tables: Mapping[str, DataFrame], rows: DataFrame, path: str, sequences: bool = False, one_file: bool = False) -> None:
    """Write ``rows`` (from ``data_lines``) with headers and end marks, as text files that follow each other by name.

    With ``sequences``, each table's end is followed by a statement that sets its id sequence past
    its largest id. ``one_file`` has a single task write all, as a dump in one file needs.
    """
    spark = rows.sparkSession
    marks = []
    for number, (name, table) in enumerate(tables.items()):
        marks += [(number, 0, f"COPY {name} ({', '.join(table.columns)}) FROM stdin;"), (number, 2, SECTION_END)]
        if sequences:
            largest = table.agg(F.max("id")).first()[0]
            marks.append((number, 3, f"SELECT setval('{name}_id_seq', {largest or 1}, {'false' if largest is None else 'true'});"))
    marked = spark.createDataFrame(marks, "table_no int, part int, line string").withColumn("position", F.lit(0).cast("long"))
    script = rows.withColumn("part", F.lit(1)).select("table_no", "part", "position", "line").unionByName(marked) \
        .orderBy("table_no", "part", "position").select("line")
    (in_one_part(script) if one_file else script).write.text(path)
