SELECT *, false AS is_new FROM dim_payment_method
UNION ALL
SELECT *, true FROM (@unseen_methods)
