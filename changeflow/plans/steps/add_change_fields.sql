SELECT log_seq, order_id, op AS __op, ts_ms AS __ts_ms
FROM change_envelopes
WHERE op IN ('r', 'c', 'u', 'd')
