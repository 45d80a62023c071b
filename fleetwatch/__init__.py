"""fleetwatch: Spark analytics over database telemetry collected from a fleet of servers.

Counter snapshots, workload statistics, extended-event XML, cached query plans, backup and
job history and catalog exports are read as DataFrames and turned into wait and I/O rankings,
costly-query and plan diagnostics, data-loss exposure, storage and index advice and alerts.

Sub-packages:

* ``sources``   - declared-schema readers, ingest jobs, upserts and file sinks
* ``functions`` - column expressions (time boundaries, packed values, XML fields, rounding)
* ``operators`` - reusable DataFrame operators (snapshot deltas, successors, Pareto cuts, top-k)
* ``plans``     - showplan XML analysis of the plan cache
* ``reports``   - the report jobs, one module per domain
* ``streaming`` - Structured Streaming captures and incremental aggregates
"""

__version__ = "0.1.0"

# Python stages (pandas UDFs) are shipped to executors by value, so executors need no separate
# installation of this package to run them.
try:
    import sys as _sys

    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except Exception:
    pass
