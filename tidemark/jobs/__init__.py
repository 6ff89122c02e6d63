"""Runnable jobs of the bank's feature and audience engine.

Every job takes a SparkSession and the folder holding the raw input tables
(``<folder>/<table>.parquet``) and returns a DataFrame.  Jobs that store
tables write them under a fresh folder in the cluster's shared checkpoint
location (see :mod:`tidemark.session`).
"""
