"""Readers and writers: the analyses' input tables, raw text files, CSV files and report sinks."""
