"""Named reports and jobs.

Every public function here takes ``(spark, data_dir)`` - a folder holding the
input tables as ``<name>.parquet`` - and returns a DataFrame, so the same
report runs on a sample folder or on the full warehouse.
"""
