"""Jobs and reports, with one package per subject area.

In each package, the modules contain DataFrame transformations. `queries` binds them to a data
directory as functions of `(spark, data_dir)`, and `sql` holds the DuckDB reference implementations
that the tests compare against.
"""
