-- n(n+1)/2 minus the sum of each order's distinct line numbers, n the largest.
WITH v AS (SELECT DISTINCT l_orderkey, l_linenumber::BIGINT AS v FROM lineitem WHERE l_linenumber IS NOT NULL),
a AS (SELECT l_orderkey, max(v) AS n, sum(v) AS s FROM v GROUP BY l_orderkey)
SELECT k.l_orderkey, a.n::INT AS n, (a.n * (a.n + 1) // 2 - a.s)::BIGINT AS missing
FROM (SELECT DISTINCT l_orderkey FROM lineitem) k LEFT JOIN a ON k.l_orderkey = a.l_orderkey
