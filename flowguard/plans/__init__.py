"""End-to-end jobs over a folder of tables: each takes (spark, folder) and returns a DataFrame.

Jobs that publish tables write them under the session's shared folder
(``spark.checkpoint.dir``) with overwrite or upsert semantics, so a rerun replaces its
outputs instead of duplicating them.
"""
