"""The named jobs.  Each is a function of (spark, base_dir) returning a DataFrame.

``base_dir`` is the folder holding the input tables as ``<name>.parquet``.
Beside a job's module, ``<job>.sql`` states the same result in plain SQL
over the raw tables; the tests compare the two.
"""
