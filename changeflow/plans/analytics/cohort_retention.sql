WITH activity AS (
    SELECT user_key, created_at, min(created_at) OVER (PARTITION BY user_key) AS first_order_at
    FROM (@facts)
    WHERE user_key IS NOT NULL AND created_at IS NOT NULL
), months AS (
    SELECT strftime(first_order_at, '%Y-%m') AS cohort_month,
           CAST(date_diff('month', first_order_at, created_at) AS INTEGER) AS months_since,
           count(DISTINCT user_key) AS active_users
    FROM activity
    GROUP BY ALL
)
SELECT *,
       first_value(active_users) OVER (PARTITION BY cohort_month ORDER BY months_since)
           AS cohort_size,
       active_users / cohort_size AS retention
FROM months
