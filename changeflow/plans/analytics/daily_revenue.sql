WITH named AS (
    SELECT * FROM (@named_facts) WHERE order_id IS NOT NULL
), sold AS (
    SELECT order_id, full_date AS day, coalesce(max(total_amount), 0) AS amount
    FROM named
    WHERE order_id NOT IN (SELECT order_id FROM named WHERE status_name = 'cancelled')
    GROUP BY ALL
), days AS (
    SELECT full_date, count(order_id) AS order_count, coalesce(sum(amount), 0) AS revenue
    FROM (SELECT DISTINCT full_date FROM dim_date WHERE full_date IS NOT NULL)
    LEFT JOIN sold ON day = full_date
    GROUP BY full_date
)
SELECT *,
       (SELECT sum(revenue) FROM days WHERE full_date BETWEEN d.full_date - 6 AND d.full_date)
           AS revenue_7d,
       (SELECT sum(revenue) FROM days
        WHERE full_date BETWEEN date_trunc('month', d.full_date) AND d.full_date)
           AS revenue_month_to_date
FROM days d
