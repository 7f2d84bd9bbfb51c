"""Readers and writers: raw tables, CSV delivery lines, and the bronze/silver/gold layers."""
