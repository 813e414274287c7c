WITH counted AS (
    FROM (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM lake_orders)
    UNPIVOT (counts FOR column_name IN (COLUMNS(*)))
), sizes AS (
    SELECT * REPLACE (length(status) AS status, length(payment_method) AS payment_method,
                      epoch(created_at) AS created_at, epoch(updated_at) AS updated_at)
    FROM (@lake)
), ranges AS (
    FROM (SELECT [min(COLUMNS(*)), max(COLUMNS(*))]::DOUBLE[] FROM sizes)
    UNPIVOT (ends FOR column_name IN (COLUMNS(*)))
)
SELECT column_name,
       counts[1] AS row_count, counts[1] - counts[2] AS null_count, counts[3] AS distinct_count,
       ends[1] AS min_value, ends[2] AS max_value
FROM counted JOIN ranges USING (column_name)
