SELECT record_partition, record_offset, CAST(record_ts AS DATE) AS landed_date,
       @order_columns, op, change_ms, deleted
FROM (@order_records)
WHERE record_value IS NOT NULL
