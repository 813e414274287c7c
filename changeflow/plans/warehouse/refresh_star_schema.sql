WITH dated AS (
    FROM dim_date WHERE full_date IS NOT NULL
), dates AS (
    FROM dated
    UNION ALL
    FROM (@lake_calendar)
    WHERE full_date NOT IN (SELECT full_date FROM dated) AND date_key NOT IN (SELECT date_key FROM dated)
), methods AS (
    FROM dim_payment_method UNION ALL FROM (@unseen_methods)
), keyed AS (
    SELECT *,
           (SELECT min(date_key) FROM dates WHERE full_date = created_at::DATE) AS date_key,
           (SELECT min(status_key) FROM dim_order_status WHERE status_name = status) AS status_key,
           (SELECT min(payment_method_key) FROM methods WHERE method_name = payment_method)
               AS payment_method_key
    FROM (@new_lake_rows)
)
SELECT @fact_columns FROM keyed
