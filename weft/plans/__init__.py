"""Named queries and jobs. Each query is a function ``(spark, data_dir) -> DataFrame``
that reads its tables from ``data_dir`` (one ``NAME.parquet`` per table) and
returns its result lazily; jobs also write their tables to a folder they are
given, or to a fresh folder under the session's shared folder."""
