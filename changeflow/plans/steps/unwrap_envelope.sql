SELECT log_seq, after_row.* FROM change_envelopes WHERE op IN ('r', 'c', 'u', 'd')
