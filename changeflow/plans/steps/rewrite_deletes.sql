SELECT log_seq, after_row.*, 'false' AS __deleted FROM change_envelopes WHERE op IN ('r', 'c', 'u')
UNION ALL
SELECT log_seq, before_row.*, 'true' FROM change_envelopes WHERE op = 'd'
