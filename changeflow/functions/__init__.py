"""Column expressions shared by the operators, all independent of the session time zone."""
