"""Readers and writers for retail tables, CSV, raw files, images and tables that are updated in place."""
