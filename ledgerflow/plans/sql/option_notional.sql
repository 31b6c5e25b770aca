-- Notional values by ticker and date, with those of flagged contracts.
WITH flags AS (
WITH chain AS (SELECT DISTINCT quote_date AS as_of, * EXCLUDE (quote_date) FROM option_chain),
bars AS (SELECT DISTINCT * FROM daily_bars),
dates AS (SELECT DISTINCT as_of, (as_of + INTERVAL 1 MONTH)::DATE AS anchor FROM chain),
months AS (SELECT as_of, anchor, (date_trunc('month', anchor) + to_months(i::INT))::DATE AS m FROM dates, range(0, 7) t(i)),
cal AS (SELECT as_of, expiry
        FROM (SELECT *, (m + to_days(((5 - isodow(m) + 7) % 7)::INT) + INTERVAL 14 DAY)::DATE AS expiry FROM months)
        WHERE expiry >= anchor),
closes AS (SELECT as_of, symbol AS ticker, arg_max(close, trade_date) AS close FROM dates JOIN bars ON trade_date < as_of GROUP BY ALL),
band AS (SELECT c.as_of, c.ticker, c.expiry, symbol, strike, coalesce(open_interest, 0) AS open_interest, coalesce(volume, 0) AS volume,
                coalesce(last_price, 0.0) AS last_price, source_pos
         FROM chain c JOIN cal USING (as_of, expiry) JOIN closes USING (as_of, ticker)
         WHERE side = 'call' AND strike > 1.1::DOUBLE * close AND strike < 1.5::DOUBLE * close),
top AS (SELECT * FROM band QUALIFY row_number() OVER (PARTITION BY as_of, ticker, expiry ORDER BY open_interest DESC, source_pos, symbol) <= 10),
hist AS (SELECT as_of, symbol, coalesce(b.volume, 0) AS v
         FROM top t JOIN bars b USING (symbol)
         WHERE trade_date > as_of - INTERVAL 40 DAY AND trade_date < as_of AND isodow(trade_date) <= 5
         QUALIFY row_number() OVER (PARTITION BY as_of, symbol ORDER BY trade_date DESC) <= 20),
med AS (SELECT as_of, symbol, count(*) AS n, median(v)::DOUBLE AS median, list_sort(list(v)) AS vs FROM hist GROUP BY ALL),
stats AS (SELECT as_of, symbol, n, any_value(median) AS median, median(abs(v - median))::DOUBLE AS mad,
                 any_value(vs)[greatest(1, least(n, ceil(0.9::DOUBLE * n)::BIGINT))]::DOUBLE AS p90
          FROM med JOIN hist USING (as_of, symbol) GROUP BY as_of, symbol, n),
scored AS (SELECT t.as_of, t.ticker, t.expiry, t.symbol, t.strike, t.open_interest, t.volume, t.last_price,
                  coalesce(n, 0)::INT AS history_days, coalesce(median, 0.0) AS median, coalesce(mad, 0.0) AS mad,
                  greatest(CASE WHEN n >= 10 THEN p90 ELSE 0.0 END, t.open_interest * 0.03::DOUBLE, 10.0::DOUBLE) AS floor,
                  0.6745::DOUBLE * (t.volume - coalesce(median, 0.0)) / greatest(coalesce(mad, 0.0), 1.0::DOUBLE) AS z,
                  coalesce(b.close, 0.0) AS previous_close
           FROM top t LEFT JOIN stats s USING (as_of, symbol)
           LEFT JOIN bars b ON b.symbol = t.symbol
                AND b.trade_date = t.as_of - to_days(CASE isodow(t.as_of) WHEN 1 THEN 3 WHEN 7 THEN 2 ELSE 1 END))
SELECT * FROM scored WHERE volume >= floor AND z > 3.5 AND last_price > previous_close
),
quotes AS (SELECT quote_date AS as_of, ticker, sum(coalesce(volume, 0)) AS traded, sum(coalesce(open_interest, 0)) AS held
           FROM (SELECT DISTINCT * FROM option_chain) GROUP BY ALL),
priced AS (SELECT as_of, q.ticker, traded, held, max_by(b.close, b.trade_date) AS close
           FROM quotes q JOIN daily_bars b ON b.symbol = q.ticker AND b.trade_date < as_of GROUP BY ALL),
flagged AS (SELECT as_of, ticker, sum(volume) AS volume FROM flags GROUP BY ALL)
SELECT as_of, ticker, close, traded * 100 * close AS traded_notional, held * 100 * close AS open_notional,
       coalesce(volume, 0) * 100 * close AS flagged_notional, coalesce(volume, 0) / nullif(traded, 0) AS flagged_share
FROM priced LEFT JOIN flagged USING (as_of, ticker)
