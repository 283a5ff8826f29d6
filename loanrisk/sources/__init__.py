"""Readers and writers: parquet loan tables, headed CSV files, prediction and metric sinks."""
