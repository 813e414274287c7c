SELECT * FROM (@new_lake_rows)
