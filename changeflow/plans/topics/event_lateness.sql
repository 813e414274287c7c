SELECT topic, record_partition,
       count(*) AS record_count,
       count(*) FILTER (lateness > 0) AS late_count,
       count(*) FILTER (lateness > 60000) AS over_minute,
       count(*) FILTER (lateness > 3600000) AS over_hour,
       count(*) FILTER (lateness > 86400000) AS over_day,
       max(lateness) AS max_lateness_ms
FROM (
    SELECT *, max(change_ms) OVER (PARTITION BY topic, record_partition ORDER BY record_offset)
              - change_ms AS lateness
    FROM (@changes)
    WHERE change_ms >= 0
)
GROUP BY topic, record_partition
