-- Per partition: distinct offsets, rows, smallest missing offset >= 0, largest offset.
WITH o AS (SELECT DISTINCT "partition", "offset" FROM txn_log),
cand AS (SELECT DISTINCT "partition", 0::BIGINT AS c FROM o UNION SELECT "partition", "offset" + 1 FROM o),
gap AS (SELECT "partition", min(c) AS first_gap FROM cand
        WHERE NOT EXISTS (SELECT 1 FROM o WHERE o."partition" = cand."partition" AND o."offset" = cand.c)
        GROUP BY "partition")
SELECT t."partition", count(DISTINCT t."offset") AS records, count(*) AS rows, g.first_gap, max(t."offset") AS max_offset
FROM txn_log t JOIN gap g ON t."partition" = g."partition" GROUP BY t."partition", g.first_gap
