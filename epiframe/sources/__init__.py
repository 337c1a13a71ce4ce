"""Readers and writers: the Parquet panel, landed CSV lines and report folders."""
