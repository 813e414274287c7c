"""Reading, validating and maintaining the lake."""
