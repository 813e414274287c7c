SELECT log_seq, 'ecommerce.' || source_db || '.' || source_table AS topic FROM change_envelopes
