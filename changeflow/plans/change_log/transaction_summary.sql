SELECT txn_id,
       count(*) FILTER (op = 'c') AS creates,
       count(*) FILTER (op = 'u') AS updates,
       count(*) FILTER (op = 'd') AS deletes,
       count(DISTINCT source_table) AS table_count,
       count(DISTINCT order_id) AS order_count,
       min(log_seq) AS first_log_seq,
       max(log_seq) AS last_log_seq,
       epoch_ms(max(ts_ms)) AS committed_at
FROM (SELECT DISTINCT * FROM change_envelopes)
WHERE source_db = 'ecommerce' AND op IN ('c', 'u', 'd') AND txn_id IS NOT NULL
GROUP BY txn_id
