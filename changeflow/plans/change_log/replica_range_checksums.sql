WITH moments (as_of) AS (
    VALUES (TIMESTAMP '2025-06-15 00:00:00')
), sides AS (
    SELECT 1 AS in_source, 0 AS in_replica, * FROM source_orders
    UNION ALL
    SELECT 0, 1, * EXCLUDE (as_of) FROM (@orders_at_moments)
), distinct_rows AS (
    SELECT order_id, sum(in_source) AS in_source, sum(in_replica) AS in_replica
    FROM sides
    GROUP BY @order_columns
)
SELECT order_id >> 6 << 6 AS range_start,
       CAST(sum(in_source) AS BIGINT) AS source_rows,
       CAST(sum(in_replica) AS BIGINT) AS replica_rows
FROM distinct_rows
GROUP BY range_start
HAVING bool_or(in_source <> in_replica)
