"""Ingest landed feed responses into a raw archive and eight daily snapshot tables."""
