"""Jobs of (spark, data_dir): read the input tables, run operators, return or write results."""
