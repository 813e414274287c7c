"""Publishing snapshots and row changes as records."""
