"""Readers and writers: tables, dump files, text files and the lookup service."""
