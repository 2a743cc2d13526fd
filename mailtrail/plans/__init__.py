"""Named queries: each takes `(spark, data_dir)`, reads its input tables and returns a DataFrame.

Queries that persist a table, checkpoint or model also take `store`, the directory to write it to.
A later run with the same directory resumes from that state. If `store` is omitted, they use a new
scratch directory that lasts until the application ends.
"""
