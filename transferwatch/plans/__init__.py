"""End-to-end jobs taking (spark, tables_dir) and returning DataFrames."""
