WITH totals AS (
    SELECT count(*) AS checked_rows,
           count(*) - count(order_id) AS null_order_id,
           count(*) - count(time_key) AS null_time_key,
           count(*) - count(status_key) AS null_status_key,
           count(*) - count(payment_method_key) AS null_payment_method_key,
           count(time_key) FILTER (NOT has_date) AS dangling_time_key,
           count(status_key) FILTER (NOT has_status) AS dangling_status_key,
           count(payment_method_key) FILTER (NOT has_method) AS dangling_payment_method_key,
           count(*) FILTER (has_date AND full_date IS DISTINCT FROM created_at::DATE) AS wrong_date,
           count(order_id) - count(DISTINCT order_id) AS repeated_order,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM fact_orders)) AS repeated_row
    FROM (@named_facts)
)
SELECT check_name, failing_rows, checked_rows
FROM totals UNPIVOT (failing_rows FOR check_name IN (COLUMNS(* EXCLUDE (checked_rows))))
