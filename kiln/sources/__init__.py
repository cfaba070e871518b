"""Readers and writers: Parquet tables, run files, images, class names, sinks."""
