SELECT log_seq, ts_ms, epoch_ms(ts_ms) AS changed_at FROM change_envelopes
