-- Text records with a null or empty value, key and value unchanged.
SELECT "partition", "offset", key, value FROM text_log WHERE value IS NULL OR length(value) = 0
