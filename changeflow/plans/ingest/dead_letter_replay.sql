WITH documents AS (
    SELECT record_partition, record_offset, try_cast(try(decode(record_value)) AS JSON) AS document
    FROM topic_records
    WHERE topic = 'ecommerce.ecommerce.orders'
), repaired AS (
    SELECT *, 'double_encoded' AS repair, try_cast(document ->> '$' AS JSON) AS body
    FROM documents
    WHERE json_type(document) = 'VARCHAR'
    UNION ALL
    SELECT *, 'wrapped', document -> 'payload'
    FROM documents
    WHERE json_exists(document, '$.schema')
)
SELECT record_partition, record_offset, repair, @order_fields
FROM repaired
WHERE json_type(body) = 'OBJECT' AND order_id IS NOT NULL
