SELECT @fact_columns, true AS reloaded
FROM (@latest_orders) @smallest_matching_key
WHERE created_at >= '2025-04-07' AND created_at < '2025-04-14'
UNION ALL
SELECT *, false
FROM (@facts)
WHERE created_at IS NULL OR created_at < '2025-04-07' OR created_at >= '2025-04-14'
