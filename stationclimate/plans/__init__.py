"""End-to-end jobs: each reads the raw tables of a data folder and returns a DataFrame.

Every job takes ``(spark, data_dir)`` where ``data_dir`` holds the raw tables
as ``<name>.parquet``. Jobs that store tables write them under the shared
work folder (see :mod:`stationclimate.sources.store`) and return what they
wrote, read back.
"""
