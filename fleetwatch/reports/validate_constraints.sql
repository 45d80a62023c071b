-- Rows violating the order tables' foreign keys and checks (NULL passes).
SELECT 'FK lineitem.l_orderkey -> orders.o_orderkey' AS constraint_name, 'FK' AS kind, 'lineitem' AS table_name,
       count(*) FILTER (WHERE l_orderkey IS NOT NULL AND l_orderkey NOT IN (SELECT o_orderkey FROM orders WHERE o_orderkey IS NOT NULL)) AS violating_rows,
       count(*) AS checked_rows FROM lineitem
UNION ALL
SELECT 'FK lineitem.l_partkey -> part.p_partkey', 'FK', 'lineitem',
       count(*) FILTER (WHERE l_partkey IS NOT NULL AND l_partkey NOT IN (SELECT p_partkey FROM part WHERE p_partkey IS NOT NULL)), count(*) FROM lineitem
UNION ALL
SELECT 'FK lineitem.l_suppkey -> supplier.s_suppkey', 'FK', 'lineitem',
       count(*) FILTER (WHERE l_suppkey IS NOT NULL AND l_suppkey NOT IN (SELECT s_suppkey FROM supplier WHERE s_suppkey IS NOT NULL)), count(*) FROM lineitem
UNION ALL
SELECT 'FK orders.o_custkey -> customer.c_custkey', 'FK', 'orders',
       count(*) FILTER (WHERE o_custkey IS NOT NULL AND o_custkey NOT IN (SELECT c_custkey FROM customer WHERE c_custkey IS NOT NULL)), count(*) FROM orders
UNION ALL
SELECT 'CHECK lineitem l_quantity > 0', 'CHECK', 'lineitem', count(*) FILTER (WHERE NOT (l_quantity > 0)), count(*) FROM lineitem
UNION ALL
SELECT 'CHECK lineitem l_discount between 0 and 1', 'CHECK', 'lineitem', count(*) FILTER (WHERE NOT (l_discount BETWEEN 0 AND 1)), count(*) FROM lineitem
UNION ALL
SELECT 'CHECK orders o_totalprice >= 0', 'CHECK', 'orders', count(*) FILTER (WHERE NOT (o_totalprice >= 0)), count(*) FROM orders
