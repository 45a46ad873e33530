"""Whole jobs and named queries over a folder of tables.

Each public function takes ``(spark, root)``: a session and the folder that
holds the ``<table>.parquet`` inputs. Jobs with side outputs write them under
a fresh run folder from :func:`webloom.session.work_dir`.
"""
