"""Jobs of (spark, data_dir) that read the landing tables, write their tables and return a result."""
