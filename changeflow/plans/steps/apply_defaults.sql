SELECT * EXCLUDE (total_amount, reasons) FROM (@checked_inserts)
