"""Inputs and outputs: table reads, the extract catalog, validated ingest, the master, sinks."""
