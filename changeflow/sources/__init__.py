"""Where rows come from and go to: topics, lakes, versioned tables and SQL databases."""
