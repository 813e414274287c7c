SELECT * FROM (@lake)
