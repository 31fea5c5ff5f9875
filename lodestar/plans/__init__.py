"""End-to-end jobs over the raw tables.

Every job is a function ``job(spark, data_dir, ...)`` that reads the tables it
needs from ``data_dir`` and returns a DataFrame. Where SQL can state a job's
result, the module keeps it beside the job as a DuckDB query over views named
after the tables; the tests compare the two.
"""
