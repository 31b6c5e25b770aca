-- Latest Monday-to-Friday date strictly before every distinct bar date.
SELECT trade_date, (trade_date - to_days(CASE isodow(trade_date) WHEN 1 THEN 3 WHEN 7 THEN 2 ELSE 1 END))::DATE AS previous_weekday
FROM (SELECT DISTINCT trade_date FROM daily_bars)
