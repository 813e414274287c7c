"""Topic inspection and health checks."""
