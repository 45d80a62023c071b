"""Report jobs, one module per domain.

Each report is a function of DataFrames returning a DataFrame, plus a ``run_<report>`` function
of ``(spark, tables)`` that reads the inputs from the folder ``tables`` and applies the report
with its default parameters.
"""

# Reports that take a reference time default to the end of the collection window of the
# exports they read ("now" for the report).
DEFAULT_AS_OF = "2026-12-01 00:00:00"
