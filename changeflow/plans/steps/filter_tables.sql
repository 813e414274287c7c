SELECT log_seq, source_db, source_table, op FROM change_envelopes WHERE source_db = 'ecommerce'
