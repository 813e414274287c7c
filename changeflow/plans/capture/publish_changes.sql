SELECT * FROM (@published_changes)
