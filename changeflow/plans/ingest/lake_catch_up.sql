SELECT @order_columns FROM (@order_records) WHERE order_id IS NOT NULL
EXCEPT
SELECT * FROM (@lake)
