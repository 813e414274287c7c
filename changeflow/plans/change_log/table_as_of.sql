WITH moments (as_of) AS (
    VALUES (TIMESTAMP '2025-06-04 12:00:00'), (TIMESTAMP '2025-06-11 12:00:00')
)
SELECT * FROM (@orders_at_moments)
