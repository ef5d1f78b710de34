"""Readers and writers: the Parquet tables of a dump folder and the
tab-separated text files the batch jobs exchange."""
