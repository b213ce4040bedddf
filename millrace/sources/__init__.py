"""Readers and writers for the raw formats the jobs receive and produce."""
