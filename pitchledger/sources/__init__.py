"""Readers and writers for input tables, partitioned directories, payload files and catalog namespaces."""
