"""Typed extended-event rows from exported event XML."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.functions.time import utc_date
from fleetwatch.functions.xml import event_data, event_field, hash_key, is_malformed, parse_event

SOURCE_COLUMNS = ["server_name", "file_name", "file_offset", "event_name", "event_time", "event_data"]

STATEMENT_EVENTS = ["sql_statement_completed", "sp_statement_completed", "rpc_completed", "sql_batch_completed"]

# Typed fields: (output name, element name, Spark type).
EVENT_FIELDS = [
    ("database_name", "database_name", "string"),
    ("session_id", "session_id", "int"),
    ("client_hostname", "client_hostname", "string"),
    ("client_app_name", "client_app_name", "string"),
    ("username", "username", "string"),
    ("duration", "duration", "bigint"),
    ("cpu_time", "cpu_time", "bigint"),
    ("logical_reads", "logical_reads", "bigint"),
    ("physical_reads", "physical_reads", "bigint"),
    ("writes", "writes", "bigint"),
    ("row_count", "row_count", "bigint"),
    ("result", "result", "int"),
    ("error_number", "error_number", "int"),
    ("severity", "severity", "int"),
    ("state", "state", "int"),
    ("message", "message", "string"),
    ("signal_duration", "signal_duration", "bigint"),
    ("object_name", "object_name", "string"),
]


def event_key(cols: Sequence[str]):
    """Identity of a source row: a digest of all its source columns."""
    return F.sha2(F.concat_ws("\u0001", *[F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in cols]), 256)


def distinct_events(xe: DataFrame, event_names: Sequence[str] | None = None) -> DataFrame:
    """Exported events with repeated exports (identical in all source columns) counted once,
    optionally only of the given types (the filter reaches the Parquet scan)."""
    if event_names is not None:
        xe = xe.where(F.col("event_name").isin(list(event_names)))
    return xe.select(*SOURCE_COLUMNS).dropDuplicates(SOURCE_COLUMNS)


def typed_event_columns(x: str = "_x") -> list:
    """Typed columns of a parsed event struct (see ``shred_events``)."""
    typed = [event_field(x, src).try_cast(t).alias(out) if t != "string" else event_field(x, src).alias(out)
             for out, src, t in EVENT_FIELDS]
    activity = event_field(x, "attach_activity_id")
    return [
        *typed,
        F.coalesce(event_data(x, "statement"), event_data(x, "batch_text")).alias("statement"),
        event_data(x, "wait_type", "text").alias("wait_type"),
        hash_key(event_field(x, "query_hash")).alias("query_hash"),
        F.when(activity.contains("-"), F.regexp_extract(activity, "^(.*)-[^-]*$", 1)).alias("activity_id"),
        F.when(activity.contains("-"), F.regexp_extract(activity, "-([^-]*)$", 1)).try_cast("int").alias("activity_seq"),
        is_malformed(x).alias("malformed"),
    ]


def shred_events(xe: DataFrame, event_names: Sequence[str] | None = None, dedupe: bool = True,
                 keep_document: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """One row per distinct event with its typed fields and a ``malformed`` flag.

    Fields come from the first data or action element of that name (entities decoded); numbers
    that do not parse are NULL. ``statement`` is data 'statement', else 'batch_text';
    ``wait_type`` is the text child of data 'wait_type'; ``query_hash`` is the hash action as 16
    upper-case hex digits; ``activity_id``/``activity_seq`` split the attach_activity_id action.

    Repeated exports are dropped before the parse, so each document is parsed once and in as many
    tasks as the shuffle has, however few files the input has. ``keep_document`` keeps the document
    in the output, ``keep`` names further columns of ``xe`` to carry along.
    """
    if event_names is not None:
        xe = xe.where(F.col("event_name").isin(list(event_names)))
    ev = xe.select(*SOURCE_COLUMNS, *keep)
    if dedupe:
        ev = ev.dropDuplicates(SOURCE_COLUMNS)
    # The parse sits in a generator so that it runs once per document and filters on parsed fields
    # stay above it instead of being pushed into the scan.
    ev = ev.select("*", F.explode(F.array(parse_event(F.col("event_data")))).alias("_x"))
    source = [c for c in SOURCE_COLUMNS if keep_document or c != "event_data"]
    return ev.select(*source, *keep, *typed_event_columns("_x"), utc_date("event_time").alias("event_date"))


def well_formed_events(xe: DataFrame, event_names: Sequence[str] | None = None) -> DataFrame:
    """Typed rows of distinct, well-formed events."""
    return shred_events(xe, event_names).where(~F.col("malformed"))
