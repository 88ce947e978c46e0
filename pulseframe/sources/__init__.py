"""Readers and writers: tables, topics, record files, metadata and archives."""
