-- Product of an order's other distinct line numbers (exact; null past 64 bits).
WITH m AS (SELECT DISTINCT l_orderkey, l_linenumber FROM lineitem WHERE l_linenumber IS NOT NULL),
p AS (SELECT a.l_orderkey, a.l_linenumber,
             coalesce(product(b.l_linenumber::HUGEINT), 1) AS prod_d, count(b.l_linenumber) AS k,
             bool_or(b.l_linenumber = 0) AS has_zero
      FROM m a LEFT JOIN m b ON a.l_orderkey = b.l_orderkey AND a.l_linenumber <> b.l_linenumber
      GROUP BY a.l_orderkey, a.l_linenumber)
SELECT l_orderkey, l_linenumber,
       CASE WHEN coalesce(has_zero, false) THEN 0
            WHEN prod_d BETWEEN -9223372036854775808 AND 9223372036854775807 THEN prod_d::BIGINT END AS product
FROM p
