"""Readers and writers: declared-schema tables, text, XML rows, sequence
files, JDBC and partitioned or task-tagged sinks."""
