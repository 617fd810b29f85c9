"""Run a function over whole texts in small Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

# Texts handled at once in a task; it bounds memory and changes no result.
TEXTS_AT_ONCE = 256


@contextmanager
def small_batches(spark: SparkSession, rows: int) -> Iterator[None]:
    """Python functions that run inside get at most ``rows`` rows at once.

    Spark builds each batch outside its heap and the task holds it whole, so
    with long rows the batches take much of an executor's memory. No result
    depends on it, and the session's own setting is put back.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(rows, int(before)) if int(before) > 0 else rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def with_text_columns(docs: DataFrame, text_col: str, fields: str,
                      start: Callable[[], Callable[[list[bytes | None]], Sequence]],
                      carry: Sequence[str] | None = None) -> DataFrame:
    """One row (doc, *fields) for each row of ``docs``.

    ``doc`` is a struct of the input columns in ``carry`` (all by default), so
    no name can clash with a new column. ``start`` runs once in each task and
    returns the function that maps a list of texts, as UTF-8 bytes or None, to
    one list of values for each field.
    """
    added = StructType.fromDDL(fields)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in carry or docs.columns]).alias("doc"),
                       F.col(f"`{text_col}`").cast("binary").alias("text"))
    types = [f.type for f in to_arrow_schema(added)]

    def run(batches):
        compute = start()
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                values = compute(part.column(1).to_pylist())
                arrays = [pa.array(v, t) for v, t in zip(values, types, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(0), *arrays], ["doc", *added.names])

    return rows.mapInArrow(run, StructType([StructField("doc", rows.schema["doc"].dataType), *added.fields]))
