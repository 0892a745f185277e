"""trailspark: GPS trajectory analytics on Spark.

The library ingests raw GPS trajectory landing data (user folders, label
files, trajectory file uploads), builds the users, activities and
trackpoints tables, labels every GPS point with the activity it falls in,
and answers questions about movement, activity statistics and data quality.
Every operator is a function from DataFrames to DataFrames built from
Spark's own joins, windows and aggregates.

Layout:
  functions/  column expressions (text cleaning, parsing, distances, time)
  sources/    landing-table readers, ingestion, table storage, JDBC
  operators/  labelling, activity, movement, quality, place and mode operators
  plans/      end-to-end jobs taking (spark, root) and returning a DataFrame
  streaming/  continuous loading of trajectory uploads
"""

__version__ = "0.1.0"
