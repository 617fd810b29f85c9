"""Writing snapshot and derived tables.

A stored table is a set of parts: a day, a run, a bucket of keys, or the whole
table. Each write puts its parts into folders of their own, and only when all
files are complete do rows in the table's index point to them, in one step.
Readers take the last written folder of each part, so they open the files of
the parts or days they ask for and no others. An empty result replaces the old
rows like any other, a failed write changes nothing, and a rerun never doubles
rows. One job at a time may write to a table.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

WHOLE = "all"
INDEX_SCHEMA = "part string, turn long, folder string, day date, columns string"
# Column that names the part of a row while several parts are written at once.
PART = "_part"


def _index(spark: SparkSession, path: str) -> DataFrame:
    """The table's index; empty if nothing was written yet."""
    try:
        return spark.read.schema(INDEX_SCHEMA).parquet(os.path.join(path, "index"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], INDEX_SCHEMA)


def _new_folder(spark: SparkSession, path: str) -> tuple[int, str]:
    turn = _index(spark, path).agg(F.coalesce(F.max("turn"), F.lit(0))).first()[0] + 1
    return turn, f"{turn:09d}-{uuid.uuid4().hex}"


def _publish(spark: SparkSession, path: str, rows: list[tuple]) -> None:
    spark.createDataFrame(rows, INDEX_SCHEMA).coalesce(1).write.mode("append").parquet(os.path.join(path, "index"))


def replace_part(df: DataFrame, path: str, part: str = WHOLE, day: dt.date | None = None) -> None:
    """Make ``df`` the rows of one part of the table in ``path``, which belongs to ``day`` if one is given."""
    turn, folder = _new_folder(df.sparkSession, path)
    folder = f"{folder}/day={day}" if day else folder
    df.write.parquet(os.path.join(path, folder))
    _publish(df.sparkSession, path, [(part, turn, folder, day, df.schema.json())])


def replace_parts(df: DataFrame, path: str, parts: Iterable[str] = (), day_col: str | None = None) -> None:
    """Replace several parts at once; the column ``PART`` names each row's part.

    Parts in ``parts`` that have no rows in ``df`` become empty. Rows of a part
    share the day in ``day_col``. One row for each part passes the driver.
    """
    spark = df.sparkSession
    turn, folder = _new_folder(spark, path)
    day = F.col(day_col) if day_col else F.lit(None).cast("date")
    rows = df.withColumns({"_day": day.cast("string"), "_folder": F.sha1(PART)})
    where = ["_day", "_folder"] if day_col else ["_folder"]
    rows.drop(*{"_day", "_folder"} - set(where)).hint("rebalance", F.col("_folder")).write.partitionBy(*where).parquet(
        os.path.join(path, folder))
    columns = df.drop(PART).schema.json()
    written = spark.read.schema(StructType().add(PART, "string").add("_day", "string").add("_folder", "string")).parquet(
        os.path.join(path, folder)).distinct().collect()
    found = [(r[PART], turn, "/".join([folder, *(f"{c}={r[c]}" for c in where)]), r["_day"] and dt.date.fromisoformat(r["_day"]), columns)
             for r in written]
    empty = set(parts) - {r[0] for r in found}
    if found or empty:
        _publish(spark, path, found + [(part, turn, None, None, columns) for part in empty])


def read_parts(spark: SparkSession, path: str, parts: Iterable[str] | None = None,
               days: Iterable[dt.date] | None = None) -> DataFrame:
    """The current rows of the table, or of some of its parts or days; one row for each part passes the driver."""
    index = _index(spark, path)
    if parts is not None:
        index = index.filter(F.col("part").isin(*parts))
    latest = index.groupBy("part").agg(F.max(F.struct("turn", "folder", "day", "columns")).alias("last")).select("last.*")
    if days is not None:
        latest = latest.filter(F.col("day").isin(*days))
    found = latest.orderBy("turn").collect()
    if not found:
        raise FileNotFoundError(f"nothing was written to {path} for {'any part' if parts is None else list(parts)}")
    schema = StructType.fromJson(json.loads(found[-1]["columns"]))
    folders = sorted(r["folder"] for r in found if r["folder"])
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[os.path.join(path, f) for f in folders])


def replace_table(df: DataFrame, path: str) -> None:
    """Replace a derived table by a new result."""
    replace_part(df, path)


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a derived table."""
    return read_parts(spark, path)


def run_key(run_ts: dt.datetime) -> str:
    return run_ts.strftime("%Y%m%dT%H%M%S%f")


def append_snapshot(df: DataFrame, path: str, run_ts: dt.datetime, day_col: str = "snapshot_day") -> None:
    """Stamp one run time on every row and append the run to a table partitioned by day.

    Rows get ``snapshot_ts = run_ts`` and ``day_col`` = its date. Rerunning
    the same run replaces its rows, and other runs stay.
    """
    stamped = df.withColumn("snapshot_ts", F.lit(run_ts).cast("timestamp_ntz")).withColumn(
        day_col, F.to_date(F.col("snapshot_ts")))
    replace_part(stamped, path, run_key(run_ts), run_ts.date())


def append_snapshots(df: DataFrame, path: str, day_col: str = "snapshot_day") -> None:
    """Append several runs in one pass; ``snapshot_ts`` holds each row's run time.

    The table is the same as after appending the runs one by one. Runs without
    rows are not known here; append such a run alone to replace its old rows.
    """
    stamped = df.withColumns({day_col: F.to_date("snapshot_ts"), PART: F.date_format("snapshot_ts", "yyyyMMdd'T'HHmmssSSSSSS")})
    replace_parts(stamped, path, day_col=day_col)


def read_snapshot(spark: SparkSession, path: str, run_ts: dt.datetime | None = None, day: dt.date | None = None) -> DataFrame:
    """The rows of all runs, of one run, or of one day's runs."""
    return read_parts(spark, path, None if run_ts is None else [run_key(run_ts)], None if day is None else [day])


LOG_SCHEMA = "file string, status string, date_key timestamp_ntz, desc string"


def log_rows(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Stage events as a DataFrame of the run log layout."""
    return spark.createDataFrame(rows, LOG_SCHEMA)


def append_run_log(log: DataFrame, path: str) -> None:
    """Append stage events to the run log, partitioned by day."""
    log.withColumn("log_day", F.to_date("date_key")).write.mode("append").partitionBy("log_day").parquet(path)
