SELECT topic,
       time_bucket(INTERVAL 10 SECOND, record_ts) AS window_start,
       window_start + INTERVAL 10 SECOND AS window_end,
       count(*) AS record_count,
       max(record_ts) AS latest_ts
FROM (@changes)
GROUP BY topic, window_start
