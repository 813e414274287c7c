-- The lake, with its times as UTC wall-clock times.
SELECT * REPLACE (make_timestamp(epoch_us(created_at)) AS created_at,
                  make_timestamp(epoch_us(updated_at)) AS updated_at)
FROM lake_orders
