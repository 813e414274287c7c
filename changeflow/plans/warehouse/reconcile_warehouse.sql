WITH orders AS (
    SELECT coalesce(s.order_id, f.order_id) AS order_id,
           count(s.order_id) > 0 AS in_source,
           count(f.order_id) AS loaded,
           count(*) FILTER (f.quantity IS NOT DISTINCT FROM s.quantity
                            AND f.status_name IS NOT DISTINCT FROM s.status
                            AND abs(f.price - s.price) <= 0.005) AS agreeing,
           if(count(s.order_id) > 0, min(s.created_at), min(f.created_at)) AS ordered_at
    FROM source_orders s FULL JOIN (@named_facts) f ON f.order_id = s.order_id
    GROUP BY 1
)
SELECT CAST(ordered_at AS DATE) AS order_date,
       CASE WHEN loaded = 0 THEN 'missing'
            WHEN NOT in_source THEN 'deleted'
            WHEN agreeing = 0 THEN 'stale'
            WHEN loaded > 1 THEN 'repeated'
            ELSE 'ok' END AS verdict,
       count(*) AS order_count,
       CAST(sum(loaded) AS BIGINT) AS fact_rows
FROM orders
WHERE order_id IS NOT NULL AND (loaded > 0 OR ordered_at <= (@mark))
GROUP BY order_date, verdict
