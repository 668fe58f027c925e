"""Job entry points, each a function of (spark, data_dir)."""
