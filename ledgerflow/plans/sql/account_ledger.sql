WITH e AS (SELECT DISTINCT ON (seq) * FROM ledger_events ORDER BY seq),
r AS (
  SELECT seq, account_id, event_type, value,
         event_type IN ('login', 'purchase', 'refund') AS known,
         coalesce(event_type IN ('login', 'purchase', 'refund') AND value IS NOT NULL AND NOT isnan(value) AND value > 0, false) AS valid
  FROM e),
d AS (
  SELECT *, CASE WHEN valid AND event_type = 'purchase' THEN value::DECIMAL(18,2)
                 WHEN valid AND event_type = 'refund' THEN -(value::DECIMAL(18,2)) ELSE 0::DECIMAL(18,2) END AS delta,
         CASE WHEN valid AND event_type = 'login' THEN 1 ELSE 0 END AS login
  FROM r)
SELECT account_id, count(*) AS events, coalesce(sum(CASE WHEN valid AND event_type = 'purchase' THEN delta END), 0)::DOUBLE AS purchases,
       coalesce(-sum(CASE WHEN valid AND event_type = 'refund' THEN delta END), 0)::DOUBLE AS refunds,
       sum(delta)::DOUBLE AS balance, sum(login)::BIGINT AS logins, count(*) FILTER (WHERE NOT valid) AS rejected FROM d GROUP BY account_id
