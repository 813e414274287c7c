"""Star schema loading, maintenance and validation."""
