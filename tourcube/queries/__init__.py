"""Ready-made jobs over a folder of tables.

Every job takes ``(spark, folder)``, where the folder holds the raw extracts
as Parquet tables named ``tourist_accommodations``, ``tourist_age_sex`` and
``tourist_revenue``, and returns a DataFrame. Jobs that store data write under
a fresh folder inside ``spark.checkpoint.dir``.

Some modules also hold DuckDB statements (constants ending in ``_SQL``) that
state what a job returns over the same tables registered as views; the test
suite compares each job with its statement.
"""
