SELECT log_seq, @order_columns FROM (@flat_changes)
