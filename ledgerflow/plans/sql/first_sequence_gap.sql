-- Smallest integer >= 0 missing from each order's non-negative line numbers.
WITH v AS (SELECT DISTINCT l_orderkey, l_linenumber::BIGINT AS v FROM lineitem WHERE l_linenumber >= 0),
cand AS (SELECT DISTINCT l_orderkey, 0::BIGINT AS c FROM lineitem UNION SELECT l_orderkey, v + 1 FROM v)
SELECT l_orderkey, min(c)::INT AS first_gap FROM cand
WHERE NOT EXISTS (SELECT 1 FROM v WHERE v.l_orderkey = cand.l_orderkey AND v.v = cand.c)
GROUP BY l_orderkey
