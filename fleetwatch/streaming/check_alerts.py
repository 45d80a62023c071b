"""Alerts for health checks, decided as results arrive.

Each check result is OK, WARNING or CRITICAL by the check's thresholds. Per route (who hears of a check),
Spark keeps the last status, the alerts of the last hour and the results that are not decided yet. An
event-time timer decides them in the order of their times, however they arrived, and wakes up again when an
alert is due to be repeated although nothing new came.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from fleetwatch.operators.nested import newest_elements
from fleetwatch.session import work_dir
from fleetwatch.sources.storage import read_declared
from fleetwatch.sources.tables import read_table, table_path
from fleetwatch.streaming.runtime import append_new_rows, file_stream, run_to_completion

MINUTE, HOUR = 60_000, 3_600_000
ROUTE = ["server_name", "check_id", "action_id"]
RULES = ["every_failure", "recovery", "repeat_period_minutes", "hourly_limit"]
DEFAULT_HOURLY_LIMIT = 60
ALERTS = ("server_name string, check_id long, action_id int, decided_at timestamp, check_value double, status string, "
          "previous_status string, action string")
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def breaches(value: Column, threshold: Column) -> Column:
    """Whether ``value`` satisfies a threshold written like '>60'; false without a threshold or value."""
    op = F.regexp_extract(threshold, r"^\s*(>=|<=|>|<|=)", 1)
    limit = F.regexp_extract(threshold, r"(-?[0-9]+(?:\.[0-9]+)?)\s*$", 1).try_cast("double")
    hit = (F.when(op == ">", value > limit).when(op == ">=", value >= limit).when(op == "<", value < limit)
           .when(op == "<=", value <= limit).when(op == "=", value == limit))
    return F.coalesce(hit, F.lit(False))


def decide(state: dict, results: list[tuple], until: int) -> list[tuple]:
    """The alerts of one route from ``results`` (time in ms, value, status; by time) and from repeats due up
    to the time ``until``: (time, value, status, previous status, action). Changes ``state``, which holds the
    route's rules, the status and value last seen, when an alert is due again, and the last hour's alerts.

    A result sends an alert when it fails with another status than before, or always if the route wants every
    failure. While a check stays failed, its alert is repeated after each repeat period. A check that is OK
    again sends a recovery if the route wants it. Beyond the hourly limit an alert is only noted as capped."""
    out = []

    def alert(time: int, before: str, action: str) -> None:
        recent = [t for t in state["sent"] if t > time - HOUR]
        capped = len(recent) >= state["hourly_limit"]
        state["sent"] = recent if capped else [*recent, time]
        out.append((time, state["value"], state["status"], before, "capped" if capped else action))
        again = state["repeat_period_minutes"]
        state["due"] = time + again * MINUTE if again and state["status"] != "OK" else None

    def repeat(before: int) -> None:
        while state["due"] is not None and state["due"] < before:
            alert(state["due"], state["status"], "repeat")

    for time, value, status in results:
        repeat(time)
        before, state["status"], state["value"] = state["status"], status, value
        if status != "OK" and (status != before or state["every_failure"]):
            alert(time, before, "send")
        elif status == "OK" and before != "OK":
            state["due"] = None
            if state["recovery"]:
                alert(time, before, "recover")
        elif status != "OK" and state["due"] == time:
            alert(time, before, "repeat")
    repeat(until + 1)
    return out


class AlertRoute(StatefulProcessor):
    """Keeps one route's results until the watermark has passed them, then decides them."""

    def init(self, handle) -> None:
        self.handle = handle
        self.waiting = handle.getMapState("waiting", "time long", "value double, status string")
        self.sent = handle.getListState("sent", "time long")
        self.last = handle.getValueState("last", "status string, value double, due long, wake long, every_failure boolean, "
                                                 "recovery boolean, repeat_period_minutes int, hourly_limit int")

    def _load(self) -> dict:
        names = ["status", "value", "due", "wake", *RULES]
        kept = dict(zip(names, self.last.get())) if self.last.exists() else dict.fromkeys(names) | {"status": "OK"}
        return kept | {"sent": [row[0] for row in self.sent.get()] if self.sent.exists() else []}

    def _save(self, state: dict) -> None:
        """Stores the state and sets one timer, for the next waiting result or repeat."""
        times = [k[0] for k in self.waiting.keys()] if self.waiting.exists() else []
        wake = min([*times, *([state["due"]] if state["due"] is not None else [])], default=None)
        if wake != state["wake"]:
            if state["wake"] is not None:
                self.handle.deleteTimer(state["wake"])
            if wake is not None:
                self.handle.registerTimer(wake)
        self.last.update((state["status"], state["value"], state["due"], wake, *(state[r] for r in RULES)))
        if state["sent"]:
            self.sent.put([(t,) for t in state["sent"]])
        else:
            self.sent.clear()

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        state = self._load()
        for pdf in rows:
            for row in pdf.itertuples():
                self.waiting.updateValue((int(row.time),), (float(row.check_value), row.status))
                state |= {"every_failure": bool(row.every_failure), "recovery": bool(row.recovery), "hourly_limit": int(row.hourly_limit),
                          "repeat_period_minutes": None if pd.isna(row.repeat_period_minutes) else int(row.repeat_period_minutes)}
        self._save(state)
        yield pd.DataFrame()

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        state, until = self._load(), timerValues.getCurrentWatermarkInMs()
        state["wake"] = None  # this timer is used up
        ready = sorted((k[0], *v) for k, v in self.waiting.iterator() if k[0] <= until) if self.waiting.exists() else []
        for time, *_ in ready:
            self.waiting.removeKey((time,))
        alerts = decide(state, ready, until)
        self._save(state)
        frame = pd.DataFrame([(*key, pd.Timestamp(t, unit="ms", tz="UTC"), *rest) for t, *rest in alerts],
                             columns=[*ROUTE, "decided_at", "check_value", "status", "previous_status", "action"])
        yield frame.astype({"check_id": "int64", "action_id": "int32", "decided_at": "datetime64[us, UTC]", "check_value": "float64"})

    def close(self) -> None:
        pass


def routed_results(reports: DataFrame, checks: DataFrame, routes: DataFrame) -> DataFrame:
    """Check results (a stream or not) with their status, once for each route of their enabled check.
    Results without a value decide nothing."""
    r = reports.select("server_name", F.explode("check_results").alias("_r")).select("server_name", "_r.*")
    r = r.where(F.col("check_value").isNotNull())
    on = checks.where("check_enabled").select("server_name", "check_id", "threshold_warning", "threshold_critical")
    to = routes.select(*ROUTE, *RULES[:3], F.coalesce("hourly_limit", F.lit(DEFAULT_HOURLY_LIMIT)).alias("hourly_limit"))
    joined = r.join(on, ["server_name", "check_id"]).join(to, ["server_name", "check_id"])
    value = F.col("check_value")
    status = F.when(breaches(value, F.col("threshold_critical")), "CRITICAL").when(
        breaches(value, F.col("threshold_warning")), "WARNING").otherwise("OK")
    time = F.col("check_time").cast("timestamp")
    return joined.select(*ROUTE, *RULES, "check_value", status.alias("status"), time.alias("check_time"), F.unix_millis(time).alias("time"))


def check_alerts_stream(spark: SparkSession, source: str, checks: DataFrame, routes: DataFrame, out: str, checkpoint: str,
                        delay: str = "0 seconds", max_files_per_trigger: int | None = None) -> DataFrame:
    """Decides alerts for the check results in the report files at ``source`` and stores them under ``out``.

    Results may arrive ``delay`` later than newer ones; those younger than that wait for the next run. State
    and progress are in ``checkpoint`` and each micro-batch's alerts are written once, so a restart neither
    repeats nor loses an alert. Times are UTC instants of the servers' own clock times."""
    results = routed_results(file_stream(spark, source, "server_reports", max_files_per_trigger), checks, routes)
    alerts = results.withWatermark("check_time", delay).groupBy(*ROUTE).transformWithStateInPandas(
        AlertRoute(), ALERTS, "Append", "EventTime")

    def process(batch: DataFrame, batch_id: int) -> None:
        append_new_rows(batch.withColumn("_day", F.to_date("decided_at").cast("string")), out, [*ROUTE, "decided_at"], ["_day"], batch_id)

    settings = {"spark.sql.streaming.stateStore.providerClass": ROCKSDB}  # timers and map state need it
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        run_to_completion(alerts, process, checkpoint)
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    schema = spark.createDataFrame([], ALERTS).schema
    return read_declared(spark, out, schema).select(*schema.names)


def run_check_alerts(spark: SparkSession, tables: str) -> DataFrame:
    reports, d = read_table(spark, tables, "server_reports"), work_dir(spark, "check-alerts")
    checks = newest_elements(reports, "health_checks")
    alerts = check_alerts_stream(spark, table_path(tables, "server_reports"), checks, newest_elements(reports, "check_routes"),
                                 f"{d}/out", f"{d}/checkpoint")
    names = checks.select("server_name", "check_id", "check_name")
    return alerts.join(names, ["server_name", "check_id"], "left")
