WITH newest AS (
    SELECT * FROM (@order_records)
    WHERE order_id IS NOT NULL AND change_ms IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY change_ms DESC, record_partition DESC, record_offset DESC
    ) = 1
)
SELECT order_id, change_ms AS deleted_ms,
       (SELECT count(*) FROM lake_orders WHERE order_id = newest.order_id) AS lake_rows_removed,
       (SELECT count(*) FROM fact_orders WHERE order_id = newest.order_id) AS fact_rows_removed
FROM newest
WHERE deleted
