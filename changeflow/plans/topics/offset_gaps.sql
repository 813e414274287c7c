SELECT topic, record_partition,
       lag(record_offset) OVER in_order + 1 AS gap_start,
       record_offset - 1 AS gap_end,
       gap_end - gap_start + 1 AS missing_count,
       lag(record_ts) OVER in_order AS before_ts,
       record_ts AS after_ts
FROM (@changes)
WINDOW in_order AS (PARTITION BY topic, record_partition ORDER BY record_offset)
QUALIFY missing_count > 0
