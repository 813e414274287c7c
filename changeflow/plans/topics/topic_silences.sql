SELECT topic,
       lag(record_ts) OVER (PARTITION BY topic ORDER BY record_ts) AS silent_from,
       record_ts AS silent_until,
       (epoch_us(silent_until) - epoch_us(silent_from)) / 1e6 AS silent_seconds
FROM (@changes)
QUALIFY silent_seconds > 15 * 60
