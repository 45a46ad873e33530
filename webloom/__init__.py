"""webloom: Spark jobs for web corpora, request logs, alert streams and client models.

Every job is a plain DataFrame-to-DataFrame function built from Spark SQL
expressions, so Catalyst can prune columns, push filters into the Parquet scan
and pick join strategies at run time.
"""

__version__ = "0.1.0"
