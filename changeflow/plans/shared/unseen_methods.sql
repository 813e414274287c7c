-- The lake's payment methods that their dimension lacks, with the keys that they would get.
SELECT (SELECT coalesce(max(payment_method_key), 0) FROM dim_payment_method)
           + row_number() OVER (ORDER BY method_name) AS payment_method_key,
       method_name
FROM (
    SELECT payment_method AS method_name FROM lake_orders WHERE payment_method IS NOT NULL
    EXCEPT
    SELECT method_name FROM dim_payment_method
)
