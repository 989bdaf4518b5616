"""Readers and writers for declared input tables, feeds, vendor files and output tables."""
