SELECT CAST(grouping(order_month, status_name, method_name) AS INTEGER) AS rolled_up,
       order_month, status_name, method_name,
       count(*) AS fact_rows,
       count(DISTINCT order_id) AS order_count,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
       coalesce(sum(total_amount), 0) AS amount
FROM (SELECT *, strftime(full_date, '%Y-%m') AS order_month FROM (@named_facts))
GROUP BY CUBE (order_month, status_name, method_name)
HAVING fact_rows > 0
