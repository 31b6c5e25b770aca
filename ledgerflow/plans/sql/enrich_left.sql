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
snap AS (
  SELECT key, arg_max(struct_pack(value := value), struct_pack(ts := ts, o := "offset")).value AS value
  FROM merchant_changelog GROUP BY key),
live AS (SELECT key, CASE WHEN json_valid(value) THEN json_extract_string(value, '$.merchantName') END AS name
         FROM snap WHERE value IS NOT NULL)
SELECT v."partition", v."offset", v.merchant_id, coalesce(l.name, 'unknown') AS merchant_name,
       CASE WHEN regexp_matches(v.value, ':\s*NaN') THEN 'NaN'::DOUBLE ELSE v.amount_text::DOUBLE END AS amount
FROM valid v LEFT JOIN live l ON v.merchant_id = l.key
