-- Shared stages of the option screen for as_of 2024-03-28.
WITH chain AS (SELECT DISTINCT * FROM option_chain),
bars AS (SELECT DISTINCT * FROM daily_bars),
p AS (SELECT DATE '2024-03-28' AS as_of, (DATE '2024-03-28' + INTERVAL 1 MONTH)::DATE AS anchor),
months AS (SELECT (date_trunc('month', anchor) + to_months(i::INT))::DATE AS m, anchor
           FROM p, range(0, 7) t(i)),
cal AS (SELECT expiry FROM (SELECT (m + to_days(((5 - isodow(m) + 7) % 7)::INT) + INTERVAL 14 DAY)::DATE AS expiry, anchor FROM months)
        WHERE expiry >= anchor),
closes AS (SELECT symbol AS ticker, arg_max(close, trade_date) AS close
           FROM bars, p WHERE trade_date < as_of GROUP BY symbol),
universe AS (SELECT c.ticker, cl.close, c.expiry, c.symbol, c.strike,
                    coalesce(c.open_interest, 0) AS open_interest, coalesce(c.volume, 0) AS volume,
                    coalesce(c.last_price, 0.0) AS last_price, c.source_pos
             FROM chain c JOIN closes cl ON c.ticker = cl.ticker, p
             WHERE c.quote_date = as_of AND c.side = 'call' AND c.expiry IN (SELECT expiry FROM cal)),
band AS (SELECT * FROM universe WHERE strike > 1.1::DOUBLE * close AND strike < 1.5::DOUBLE * close),
ranked AS (SELECT *, row_number() OVER (PARTITION BY ticker, expiry ORDER BY open_interest DESC, source_pos, symbol) AS rank,
                  count(*) OVER (PARTITION BY ticker, expiry) AS in_band FROM band),
top AS (SELECT * FROM ranked WHERE rank <= 10),
hist AS (SELECT symbol, trade_date, coalesce(volume, 0) AS v,
                 row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC) AS pos
          FROM bars, p
          WHERE trade_date > as_of - INTERVAL 40 DAY AND trade_date < as_of AND isodow(trade_date) <= 5
          QUALIFY pos <= 20),
med AS (SELECT symbol, count(*) AS n, median(v)::DOUBLE AS median, list_sort(list(v)) AS vs, sum(v) AS total FROM hist GROUP BY symbol),
stats AS (SELECT m.symbol, m.n, m.median,
                 (SELECT median(abs(h.v - m.median)) FROM hist h WHERE h.symbol = m.symbol)::DOUBLE AS mad,
                 vs[greatest(1, least(n, ceil(0.9::DOUBLE * n)::BIGINT))]::DOUBLE AS p90, total
          FROM med m)
SELECT t.symbol, coalesce(s.n, 0)::INT AS n, coalesce(s.median, 0.0) AS median, coalesce(s.mad, 0.0) AS mad, coalesce(s.p90, 0.0) AS p90, coalesce(s.total, 0)::BIGINT AS total FROM top t LEFT JOIN stats s ON t.symbol = s.symbol
