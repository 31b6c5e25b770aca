-- Names by merchant; of versions with equal time the last one counts.
WITH versions AS (
    SELECT key, ts, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN json_extract_string(value, '$.merchantName') END AS name
    FROM merchant_changelog
    QUALIFY row_number() OVER (PARTITION BY key, ts ORDER BY "offset" DESC, partition DESC) = 1),
changes AS (SELECT *, lag(name) OVER (PARTITION BY key ORDER BY ts) AS before FROM versions QUALIFY name IS DISTINCT FROM before),
periods AS (SELECT *, lead(ts) OVER (PARTITION BY key ORDER BY ts) AS valid_to FROM changes)
SELECT key AS merchant_id, name AS merchant_name, ts AS valid_from, valid_to FROM periods WHERE name IS NOT NULL
