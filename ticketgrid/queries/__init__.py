"""All jobs and reports, exposed as functions of ``(spark, data_dir)``.

``data_dir`` holds one Parquet table per dataset, ``NAME.parquet``. Queries that write output use a
new directory under ``spark.checkpoint.dir`` and return the written rows. The ``*_sql`` modules
provide equivalent DuckDB SQL, independent of the Spark plans, as a reference for the tests.
"""
