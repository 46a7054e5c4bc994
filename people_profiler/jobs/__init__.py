"""One function per query, taking (spark, tables_dir) and returning a DataFrame."""
