"""Readers: raw extract tables, the click topic (batch and stream), landed CSV files."""
