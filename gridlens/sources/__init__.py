"""Readers for landed tables and payloads, feed normalisers and sinks."""
