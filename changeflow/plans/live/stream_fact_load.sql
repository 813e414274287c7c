SELECT record_partition, record_offset, @fact_columns
FROM (@order_records) @smallest_matching_key
WHERE order_id IS NOT NULL AND deleted IS NOT TRUE
