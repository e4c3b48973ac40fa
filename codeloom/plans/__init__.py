"""Predefined jobs and reports over a directory of tables, each a function of `(spark, data_dir)`.

Plans that write data accept an `output` directory. By default they write to a temporary directory in
the cluster's shared storage, which is kept until the application ends. The `*_sql` modules compute
the same results in DuckDB SQL as an independent check.
"""
