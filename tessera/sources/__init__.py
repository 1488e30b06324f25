"""Readers and writers: plain text, delimited text, typed records and named table folders."""
