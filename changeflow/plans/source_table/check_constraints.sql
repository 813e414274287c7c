SELECT request_id, unnest(reasons) AS reason FROM (@checked_inserts)
