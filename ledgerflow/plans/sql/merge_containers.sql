-- Every order's items copied into its customer's smallest order; sources keep theirs.
WITH own AS (
  SELECT o.o_orderkey, o.o_custkey, count(l.l_orderkey) AS items, coalesce(sum(l.l_quantity::DOUBLE), 0.0) AS w
  FROM orders o LEFT JOIN lineitem l ON l.l_orderkey = o.o_orderkey GROUP BY o.o_orderkey, o.o_custkey),
firsts AS (SELECT o_custkey, min(o_orderkey) AS target FROM orders WHERE o_custkey IS NOT NULL GROUP BY o_custkey),
recv AS (SELECT f.target, sum(s.items) AS items, sum(s.w) AS w
         FROM own s JOIN firsts f ON s.o_custkey = f.o_custkey AND s.o_orderkey <> f.target GROUP BY f.target)
SELECT own.o_orderkey, r.target IS NOT NULL AS is_target,
       (own.items + coalesce(r.items, 0))::BIGINT AS items, own.w + coalesce(r.w, 0.0) AS total_weight
FROM own LEFT JOIN recv r ON own.o_orderkey = r.target
