"""Jobs over a folder of stored tables: each takes (spark, data_dir)."""
