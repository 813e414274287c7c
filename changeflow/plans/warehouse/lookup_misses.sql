WITH asked AS (
    SELECT unnest(['dim_date', 'dim_order_status', 'dim_payment_method']) AS dimension_name,
           unnest([strftime(created_at, '%Y-%m-%d'), status, payment_method]) AS lookup_value
    FROM (@lake)
), members (dimension, member) AS (
    SELECT 'dim_date', strftime(full_date, '%Y-%m-%d') FROM dim_date
    UNION ALL
    SELECT 'dim_order_status', status_name FROM dim_order_status
    UNION ALL
    SELECT 'dim_payment_method', method_name FROM dim_payment_method
)
SELECT dimension_name, lookup_value, count(member) AS match_count, lake_rows
FROM (SELECT *, count(*) AS lake_rows FROM asked GROUP BY ALL)
LEFT JOIN members ON dimension = dimension_name AND member = lookup_value
GROUP BY ALL
HAVING match_count <> 1
