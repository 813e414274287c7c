SELECT @fact_columns FROM (@new_lake_rows) @every_matching_key
