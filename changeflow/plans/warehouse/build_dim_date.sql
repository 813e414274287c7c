SELECT * FROM (@lake_calendar)
