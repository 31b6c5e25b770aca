-- Distinct records of txn_log with their validity and first-record flag.
WITH recs AS (SELECT DISTINCT ON ("partition", "offset") * FROM txn_log ORDER BY "partition", "offset"),
j AS (SELECT *, try(decode(value)) AS s FROM recs),
o AS (SELECT *, CASE WHEN s IS NOT NULL AND json_valid(s) THEN json_type(s) = 'OBJECT' ELSE false END AS is_obj FROM j),
v AS (SELECT *, CASE WHEN is_obj THEN coalesce(
                  json_type(s, '$.merchantId') = 'VARCHAR' AND json_type(s, '$.transactionId') = 'VARCHAR'
                  AND json_type(s, '$.amount') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
                  AND json_type(s, '$.eventTimestampMs') IN ('UBIGINT', 'BIGINT'), false)
                 ELSE false END AS valid
      FROM o),
d AS (SELECT "partition", "offset", key, value, topic, ts, valid,
             CASE WHEN valid THEN json_extract_string(s, '$.merchantId') END AS merchant_id,
             CASE WHEN valid THEN json_extract_string(s, '$.transactionId') END AS transaction_id,
             CASE WHEN valid THEN json_extract(s, '$.amount')::DOUBLE END AS amount,
             CASE WHEN valid THEN make_timestamp(json_extract(s, '$.eventTimestampMs')::BIGINT * 1000) END AS event_time
      FROM v),
f AS (SELECT *, CASE WHEN valid THEN row_number() OVER (PARTITION BY transaction_id ORDER BY ts, "partition", "offset") = 1
                     ELSE false END AS kept,
             CASE WHEN valid THEN first_value(struct_pack(p := "partition", o := "offset"))
                  OVER (PARTITION BY transaction_id ORDER BY ts, "partition", "offset") END AS fr
      FROM d),
mev AS (
  SELECT "partition", "offset", key, value, regexp_replace(value, ':\s*NaN', ':0', 'g') AS v2 FROM merchant_event_log),
mp AS (SELECT *, coalesce(CASE WHEN json_valid(v2) THEN json_type(v2) = 'OBJECT' ELSE false END, false) AS parsed FROM mev),
mr AS (SELECT "partition", "offset",
              CASE WHEN key IS NULL OR key = '' THEN 'bad_key' WHEN NOT parsed THEN 'null_event'
                   WHEN json_extract_string(v2, '$.amount') IS NULL OR json_extract_string(v2, '$.amount') LIKE '-%' THEN 'bad_amount' END AS reason
       FROM mp),
tx AS (SELECT "partition", "offset", CASE WHEN value IS NULL THEN 'null_value' WHEN length(value) = 0 THEN 'empty_value' END AS reason FROM text_log)
SELECT 'transaction_etl' AS job, 'SCHEMA_VALIDATION' AS reason, count(*) AS records FROM f WHERE NOT valid
UNION ALL SELECT 'merchant_etl', reason, count(DISTINCT ("partition", "offset")) FROM mr WHERE reason IS NOT NULL GROUP BY reason
UNION ALL SELECT 'text_etl', reason, count(DISTINCT ("partition", "offset")) FROM tx WHERE reason IS NOT NULL GROUP BY reason
