-- Calls quoted on 2024-03-28 strictly inside 1.1 and 1.5 times the ticker's last close before it.
WITH chain AS (SELECT DISTINCT * FROM option_chain),
closes AS (SELECT symbol AS ticker, arg_max(close, trade_date) AS close
           FROM (SELECT DISTINCT * FROM daily_bars) WHERE trade_date < DATE '2024-03-28' GROUP BY symbol)
SELECT c.ticker, c.expiry, c.symbol, c.strike, cl.close, c.open_interest, c.volume, c.last_price, c.source_pos
FROM chain c JOIN closes cl ON c.ticker = cl.ticker
WHERE c.quote_date = DATE '2024-03-28' AND c.side = 'call'
  AND c.strike > 1.1::DOUBLE * cl.close AND c.strike < 1.5::DOUBLE * cl.close
