"""Spark jobs for quarterly tourism statistics published as long-form cubes.

The package cleans raw statistical extracts (every field text, bilingual
labels, pre-computed subtotals stored beside detail rows), stores them as a
year-partitioned Parquet lake and as month-partitioned catalog tables, stages
them under English names, and builds the aggregate marts and dashboard
queries that answer share-of-total and year-over-year questions.

Subpackages:

* ``functions``  - column expressions: periods, lenient integer parsing, code lists.
* ``operators``  - DataFrame -> DataFrame steps: header rules, filters, analysis, checks.
* ``sources``    - readers and writers: CSV extracts, the lake, catalog tables and views.
* ``plans``      - the cube specifications, cleaning, staging, marts and the full refresh.
* ``streaming``  - Structured Streaming versions of cleaning and the accommodation mart.
* ``queries``    - ready-made jobs that take a folder of tables and return a DataFrame.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "queries"]
