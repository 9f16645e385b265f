"""Named jobs over the raw tables; each takes (spark, data_dir)."""
