WITH bars AS (SELECT DISTINCT * FROM daily_bars),
p AS (SELECT DATE '2024-03-28' AS as_of),
syms AS (SELECT DISTINCT symbol FROM option_chain),
hist AS (SELECT symbol, trade_date, coalesce(volume, 0) AS v,
                 row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC) AS pos
          FROM bars, p
          WHERE trade_date > as_of - INTERVAL 40 DAY AND trade_date < as_of AND isodow(trade_date) <= 5
          QUALIFY pos <= 20)
SELECT h.symbol, h.trade_date, h.v::BIGINT AS volume, h.pos::INT AS pos FROM hist h WHERE h.symbol IN (SELECT symbol FROM syms)
