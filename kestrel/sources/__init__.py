"""Readers and writers: input tables, files, catalog tables, JDBC, documents, cells."""
