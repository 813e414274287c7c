WITH merged AS (
    SELECT * FROM (@latest_orders) WHERE (@mark) IS NULL OR updated_at > (@mark)
)
SELECT @fact_columns,
       if(order_id IN (SELECT order_id FROM fact_orders), 'updated', 'inserted') AS merge_action
FROM merged @smallest_matching_key
UNION ALL
SELECT *, 'kept' FROM (@facts) ANTI JOIN merged USING (order_id)
