-- The fact table, with its time as a UTC wall-clock time.
SELECT * REPLACE (make_timestamp(epoch_us(created_at)) AS created_at) FROM fact_orders
