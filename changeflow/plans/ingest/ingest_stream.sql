SELECT @order_columns FROM (@order_records)
