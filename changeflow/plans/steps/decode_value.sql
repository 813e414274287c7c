SELECT record_partition, record_offset, try(decode(record_value)) AS value_text
FROM (@order_records)
