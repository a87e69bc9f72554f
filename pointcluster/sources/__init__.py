"""Readers and writers: catalog tables, raw point lines, saved model files, text point files."""
