"""Individual pipeline steps, for isolating the step that produces an incorrect row."""
