"""Readers: raw tables by path, CSV with inference or a declared schema, other formats."""
