SELECT max(created_at) FROM (@facts)
