-- Per server, gauges from its newest health record: CPU shares, memory utilization and pressure flags.
WITH r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY server_name, record_id ORDER BY collected_at DESC) rn
                          FROM cpu_ring_buffer WHERE ring_buffer_type = 'RING_BUFFER_SCHEDULER_MONITOR') WHERE rn = 1),
p AS (SELECT server_name, record_id, collected_at - (ms_ticks - timestamp_ticks) * INTERVAL 1 MILLISECOND AS event_time,
             TRY_CAST(regexp_extract(record, '<ProcessUtilization>([^<]*)</ProcessUtilization>', 1) AS INT) AS sql_cpu,
             TRY_CAST(regexp_extract(record, '<SystemIdle>([^<]*)</SystemIdle>', 1) AS INT) AS system_idle,
             TRY_CAST(regexp_extract(record, '<MemoryUtilization>([^<]*)</MemoryUtilization>', 1) AS INT) AS memory_utilization
      FROM r WHERE record LIKE '%</Record>'),
k AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY server_name ORDER BY event_time DESC, record_id DESC) pos
                     FROM p WHERE sql_cpu IS NOT NULL AND system_idle IS NOT NULL) WHERE pos = 1),
s AS (SELECT server_name, count(DISTINCT scheduler_id) AS schedulers, sum(runnable_tasks_count) AS runnable_tasks, sum(work_queue_count) AS queued_tasks
      FROM (SELECT DISTINCT server_name, x.* FROM (SELECT server_name, unnest(scheduler_samples) AS x FROM server_reports) WHERE x.scheduler_id < 255)
      GROUP BY server_name, collected_at QUALIFY row_number() OVER (PARTITION BY server_name ORDER BY collected_at DESC) = 1),
n AS (SELECT server_name, counter_name, arg_max(cntr_value, collected_at) AS v FROM (SELECT server_name, x.* FROM
      (SELECT server_name, unnest(perf_counters) AS x FROM server_reports)) GROUP BY server_name, object_name, counter_name, instance_name),
m AS (SELECT server_name, min(v) FILTER (counter_name = 'Page life expectancy') AS page_life_expectancy,
             max(v) FILTER (counter_name = 'Memory Grants Pending') AS memory_grants_pending FROM n GROUP BY server_name),
f AS (SELECT DISTINCT ON (server_name) server_name, cpu_count, memory_mb FROM fleet_servers)
SELECT k.server_name, f.cpu_count, f.memory_mb, event_time, sql_cpu, 100 - system_idle - sql_cpu AS other_cpu, system_idle,
       memory_utilization, s.schedulers, s.runnable_tasks, s.queued_tasks, m.page_life_expectancy, m.memory_grants_pending,
       100 - system_idle > 80 AS cpu_pressure, s.runnable_tasks > s.schedulers OR s.queued_tasks > 0 AS scheduler_pressure,
       memory_utilization < 100 OR m.memory_grants_pending > 0 OR m.page_life_expectancy * 4096 < f.memory_mb * 300 AS memory_pressure
FROM k LEFT JOIN f USING (server_name) LEFT JOIN s USING (server_name) LEFT JOIN m USING (server_name)
