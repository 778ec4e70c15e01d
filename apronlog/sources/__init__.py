"""Readers and writers for logs, tables and registered schemas."""
