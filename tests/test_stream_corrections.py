"""Streams on odd input: fields that are NULL, malformed documents, nothing to capture, and records that a
later collection moves. All rows are made up for the tests."""

import datetime as dt
import os
from fleetwatch.schemas import TABLES
from fleetwatch.sources.ingest import ingest_wait_snapshots

TIMEOUT = ('<event name="rpc_completed"><data name="duration"><value>7</value></data>'
           '<data name="result"><value>2</value></data></event>')
ERROR = ('<event name="error_reported"><data name="severity"><value>16</value></data>'
         '<data name="error_number"><value>50000</value></data></event>')


def table(spark, name, rows, path):
    """A file of the named table; columns that a row lacks are NULL."""
    schema = TABLES[name]
    df = spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)
    df.coalesce(1).write.mode("append").parquet(path)
    return df


def event(name, document, time=dt.datetime(2026, 11, 1, 2, tzinfo=dt.timezone.utc), **more):
    return {"server_name": "s1", "file_name": "f", "file_offset": 1, "event_name": name, "event_time": time,
            "event_data": document} | more


def test_ingest_with_every_row_set_aside_is_empty(spark, scratch):
    source = os.path.join(scratch, "waits")
    table(spark, "wait_snapshots", [{"server_name": "s1"}], source)
    assert ingest_wait_snapshots(spark, source, os.path.join(scratch, "out")).count() == 0
