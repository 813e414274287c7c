SELECT @fact_columns
FROM (FROM (@latest_orders) ANTI JOIN fact_orders USING (order_id)) @smallest_matching_key
WHERE (@mark) IS NOT NULL AND (created_at IS NULL OR created_at <= (@mark))
