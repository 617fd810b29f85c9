"""Validate landed responses against their declared body schema.

Each landed row is parsed once with ``from_json``. A row whose body is null,
blank, not a JSON object, or lacks the table's data path is a reject with a
reason; a bad row never stops the batch. The outcome depends on the body only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.once import with_column_once
from .bodies import RESPONSE_TABLES

PAYLOAD = "payload"


def _get_path(root: Column, path: str) -> Column:
    out = root
    for part in path.split("."):
        out = out.getField(part)
    return out


def parse_responses(raw: DataFrame, table: str, body_schema: str | None = None) -> DataFrame:
    """Parse the ``body`` of landed rows of ``table``.

    Returns the input columns without ``body`` plus ``payload`` (the struct at
    the table's data path), ``ok`` and ``reason`` (``null_body``, ``empty``,
    ``not_json`` or ``no_data``; null when the row parsed). A narrower
    ``body_schema`` reading only some fields classifies every row the same
    way, since the outcome depends on the syntax and the data path only.
    """
    spec = RESPONSE_TABLES[table]
    schema = body_schema or spec.body_schema
    body = F.col("body")
    # Between the brackets of an array and before a mark of its own, a body followed by more text isn't cut short:
    # either the array is malformed or the mark isn't its second element.
    mark = F.xxhash64(body).cast("string")
    parsed = F.from_json(F.concat(F.lit("["), body, F.lit(',{"_mark":"'), mark, F.lit('"}]')), f"array<struct<{schema}, _mark: string>>",
                         {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    j = F.col("_j")
    data = _get_path(j, spec.data_path)
    reason = (
        F.when(body.isNull(), F.lit("null_body"))
        .when(body.rlike(r"^\s*$"), F.lit("empty"))
        .when(j.isNull() | ~F.col("_one"), F.lit("not_json"))
        .when(data.isNull(), F.lit("no_data"))
    )
    keep = [c for c in raw.columns if c != "body"]
    return (
        with_column_once(raw, "_all", parsed)
        .withColumn("_j", F.get("_all", F.lit(0)))
        .withColumn("_one", (F.size("_all") == 2) & F.get("_all", F.lit(1))["_mark"].eqNullSafe(mark) & body.rlike(r"^\s*\{"))
        .select(*keep, F.when(reason.isNull(), data).alias(PAYLOAD), reason.alias("reason"))
        .withColumn("ok", F.col("reason").isNull())
    )


def request_key(table: str) -> Column:
    """The table's request columns as text joined by ``|``."""
    keys = RESPONSE_TABLES[table].keys
    return F.concat_ws("|", *[F.col(k).cast("string") for k in keys])


def parsed_rows(raw: DataFrame, table: str, body_schema: str | None = None) -> DataFrame:
    """Only the rows that parsed, with their ``payload``."""
    return parse_responses(raw, table, body_schema).filter(F.col("ok")).drop("ok", "reason")



def rejected_rows(raw: DataFrame, table: str) -> DataFrame:
    """Quarantine rows: request key, fetch time and reason of each reject."""
    return (
        parse_responses(raw, table)
        .filter(~F.col("ok"))
        .select(F.lit(table).alias("table_name"), request_key(table).alias("request_key"),
                "fetched_at", "landed_at", "reason")
    )


def response_ingest(raw: DataFrame, table: str) -> DataFrame:
    """One row per landed row: table, request key, fetch time, ok and reason."""
    return parse_responses(raw, table).select(
        F.lit(table).alias("table_name"),
        request_key(table).alias("request_key"),
        "fetched_at",
        "ok",
        "reason",
    )
