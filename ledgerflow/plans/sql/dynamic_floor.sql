WITH bars AS (SELECT DISTINCT * FROM daily_bars),
p AS (SELECT DATE '2024-03-28' AS as_of),
q AS (SELECT DISTINCT symbol, coalesce(open_interest, 0) AS open_interest, coalesce(volume, 0) AS volume,
             coalesce(last_price, 0.0) AS last_price
      FROM option_chain WHERE quote_date = DATE '2024-03-28'),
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
SELECT q.symbol, q.open_interest, coalesce(s.n, 0)::INT AS n, coalesce(s.p90, 0.0) AS p90, greatest(CASE WHEN coalesce(s.n, 0) >= 10 THEN s.p90 ELSE 0.0 END, q.open_interest * 0.03::DOUBLE, 10.0::DOUBLE) AS floor FROM q LEFT JOIN stats s ON q.symbol = s.symbol
