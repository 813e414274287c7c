SELECT record_partition, record_offset, @order_columns FROM (@order_records)
