SELECT CAST(created_at AS DATE) AS created_date,
       CAST(sum(copies) AS BIGINT) AS rows_before,
       count(*) AS rows_after,
       count(DISTINCT order_id) AS order_count,
       coalesce(sum(total_amount), 0) AS amount_after
FROM (SELECT *, count(*) AS copies FROM (@lake) GROUP BY ALL)
GROUP BY created_date
