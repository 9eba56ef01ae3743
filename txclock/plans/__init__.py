"""Jobs over a folder of captured tables: each takes (spark, tables_dir, ...) and
returns a DataFrame; jobs that own a stored table also write it when given a path."""
