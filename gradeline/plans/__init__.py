"""Named jobs: each reads the input tables from a folder and returns a DataFrame.

Every job has the signature ``job(spark, data_dir, ...)``. Jobs that keep
their result write it below :func:`gradeline.session.output_root`. Where a
job's result can be stated in SQL, a DuckDB query over the same tables sits
beside it as a ``*_SQL`` constant; the test suite compares the two.
"""
