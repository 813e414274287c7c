SELECT @fact_columns FROM (@lake) @every_matching_key
