"""Jobs over a folder of tables: each is ``job(spark, tables_dir) -> DataFrame``.

A job reads its tables with declared schemas, applies operators, writes
what it must publish under the session's shared folder, and returns its
result as a DataFrame.
"""
