"""Readers and writers for corpus tables, record files, stage folders, stop lists and updatable tables."""
