"""Table state, history and consistency checks derived from the change log."""
