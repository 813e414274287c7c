SELECT *
FROM (@latest_orders)
JOIN (SELECT order_id, count(*) AS row_count FROM lake_orders GROUP BY order_id) USING (order_id)
