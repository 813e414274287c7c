"""Reports, estimates and predictions."""
