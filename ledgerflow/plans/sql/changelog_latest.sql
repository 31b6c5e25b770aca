-- Latest version per key by (ts, offset), dropped when it is a tombstone.
WITH latest AS (
  SELECT key, arg_max(struct_pack(value := value, ts := ts, o := "offset"), struct_pack(ts := ts, o := "offset")) AS v
  FROM merchant_changelog GROUP BY key)
SELECT key AS merchant_id, v.value AS value,
       CASE WHEN json_valid(v.value) THEN json_extract_string(v.value, '$.merchantName') END AS merchant_name,
       v.ts AS ts, v.o AS "offset"
FROM latest WHERE v.value IS NOT NULL
