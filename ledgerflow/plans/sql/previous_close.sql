-- Close of each quoted symbol on the weekday before 2024-03-28 (2024-03-27), 0.0 when absent.
WITH q AS (SELECT DISTINCT symbol FROM option_chain WHERE quote_date = DATE '2024-03-28'),
pc AS (SELECT DISTINCT symbol, close FROM daily_bars WHERE trade_date = DATE '2024-03-27')
SELECT q.symbol, coalesce(pc.close, 0.0) AS previous_close, pc.close IS NOT NULL AS has_bar
FROM q LEFT JOIN pc ON q.symbol = pc.symbol
