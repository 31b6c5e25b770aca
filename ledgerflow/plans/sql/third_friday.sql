-- Third Friday of the month of every distinct expiry.
SELECT expiry, tf AS third_friday, expiry = tf AS is_monthly
FROM (SELECT expiry, (date_trunc('month', expiry) + to_days(((5 - isodow(date_trunc('month', expiry)) + 7) % 7)::INT)
                      + INTERVAL 14 DAY)::DATE AS tf
      FROM (SELECT DISTINCT expiry FROM option_chain))
