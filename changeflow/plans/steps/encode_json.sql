SELECT log_seq, record_key, record_value FROM (@flat_changes)
