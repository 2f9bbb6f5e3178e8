"""Streams: current rows, outcome ingest, run status and load volume, kept up to date continuously."""
