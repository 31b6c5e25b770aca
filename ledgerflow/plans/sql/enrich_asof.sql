WITH ev AS (
  SELECT "partition", "offset", key, ts, value,
         regexp_replace(value, ':\s*NaN', ':0', 'g') AS v2
  FROM merchant_event_log),
dec AS (
  SELECT *, coalesce(CASE WHEN json_valid(v2) THEN json_type(v2) = 'OBJECT' ELSE false END, false) AS parsed FROM ev),
typed AS (
  SELECT "partition", "offset", key, ts, value, parsed,
         CASE WHEN parsed THEN json_extract_string(v2, '$.merchantId') END AS merchant_id,
         CASE WHEN parsed THEN json_extract_string(v2, '$.amount') END AS amount_text
  FROM dec),
valid AS (
  SELECT * FROM typed
  WHERE key IS NOT NULL AND key <> '' AND parsed AND amount_text IS NOT NULL
    AND (amount_text = '0' OR amount_text NOT LIKE '-%')),
versions AS (
  SELECT key, ts, "offset", value,
         CASE WHEN json_valid(value) THEN json_extract_string(value, '$.merchantName') END AS name
  FROM merchant_changelog),
cur AS (
  SELECT v."partition", v."offset", v.merchant_id,
         arg_max(struct_pack(value := c.value, name := c.name), struct_pack(ts := c.ts, o := c."offset")) AS p
  FROM valid v LEFT JOIN versions c ON c.key = v.merchant_id AND c.ts <= v.ts
  GROUP BY v."partition", v."offset", v.merchant_id)
SELECT "partition", "offset", merchant_id,
       CASE WHEN p.value IS NOT NULL AND p.name IS NOT NULL THEN p.name ELSE 'unknown' END AS merchant_name,
       coalesce(p.value IS NOT NULL, false) AS matched
FROM cur
