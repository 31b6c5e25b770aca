-- Item count and total non-null quantity per order.
SELECT o.o_orderkey, count(l.l_orderkey) AS items, coalesce(sum(l.l_quantity::DOUBLE), 0.0) AS total_weight
FROM (SELECT DISTINCT o_orderkey FROM orders) o LEFT JOIN lineitem l ON l.l_orderkey = o.o_orderkey
GROUP BY o.o_orderkey
