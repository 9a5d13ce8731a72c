"""Built-in jobs that run on a folder of source tables.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write data use their own
scratch warehouse and return the result read back from it. To persist the tables, call the
functions in ``starloom.plans`` with your own warehouse.

Where a job can be expressed in SQL, a constant next to it holds the equivalent DuckDB query.
It documents the job's semantics, and the tests compare the two results.
"""
