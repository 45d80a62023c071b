-- Equal-depth histogram of lineitem.l_quantity with 200 steps (keys at sorted positions ceil(kN/200)).
WITH v AS (SELECT l_quantity::DOUBLE AS v FROM lineitem WHERE l_quantity IS NOT NULL),
n AS (SELECT count(*) AS n FROM v),
pos AS (SELECT DISTINCT CAST(ceil(k * n / 200.0) AS BIGINT) AS p FROM n, range(1, 201) t(k)),
sorted AS (SELECT v, row_number() OVER (ORDER BY v) AS rn FROM v),
keys AS (SELECT DISTINCT s.v FROM sorted s JOIN pos ON s.rn = pos.p),
kn AS (SELECT v, row_number() OVER (ORDER BY v) AS step, lag(v) OVER (ORDER BY v) AS prev FROM keys),
c AS (SELECT v, count(*) AS c FROM v GROUP BY v)
SELECT 'lineitem.l_quantity' AS column_name, step::INT AS step_number, kn.v AS range_high_key,
       (SELECT c FROM c WHERE c.v = kn.v)::BIGINT AS eq_rows,
       coalesce((SELECT sum(c) FROM c WHERE c.v < kn.v AND (kn.prev IS NULL OR c.v > kn.prev)), 0)::BIGINT AS range_rows,
       (SELECT count(*) FROM c WHERE c.v < kn.v AND (kn.prev IS NULL OR c.v > kn.prev))::BIGINT AS distinct_range_rows,
       CASE WHEN (SELECT count(*) FROM c WHERE c.v < kn.v AND (kn.prev IS NULL OR c.v > kn.prev)) = 0 THEN 1.0
            ELSE (SELECT sum(c) FROM c WHERE c.v < kn.v AND (kn.prev IS NULL OR c.v > kn.prev))::DOUBLE
                 / (SELECT count(*) FROM c WHERE c.v < kn.v AND (kn.prev IS NULL OR c.v > kn.prev)) END AS avg_range_rows
FROM kn
