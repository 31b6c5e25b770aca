-- A text record is valid when its value is present and non-empty.
SELECT "partition", "offset", coalesce(value IS NOT NULL AND length(value) > 0, false) AS valid FROM text_log
