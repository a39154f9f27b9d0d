"""Sinks: Parquet directories committed through small marker files, and CSV exports.

Files are never deleted or overwritten. New data is written to a new directory and then committed
with a marker that points to it, so an interrupted job always leaves the previous output intact.
"""
