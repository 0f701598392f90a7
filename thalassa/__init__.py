"""Spark-native processing of ocean profiling float data.

The package ingests archives of NetCDF classic files into keyed Parquet tables,
cleans, checks and deduplicates those tables, joins them into model-ready
datasets and offers space-time and vector search plus MLlib modelling on top.

Layout:

* ``sources``   - table catalog, archive listing, NetCDF decoding, sinks
* ``functions`` - column expressions (text cleaning, time, geodesy)
* ``operators`` - DataFrame-to-DataFrame building blocks (dedup, quality, merge)
* ``plans``     - end-to-end jobs composed from the operators
* ``streaming`` - the continuous archive ingest
"""

__version__ = "0.1.0"
