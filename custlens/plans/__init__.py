"""End-to-end jobs: one function per named query, each taking (spark, tables_dir).

`tables_dir` is the folder holding the Parquet tables; jobs that write
durable outputs put them under the session's shared checkpoint folder.
"""
