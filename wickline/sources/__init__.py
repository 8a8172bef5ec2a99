"""Readers for landed data, and readers and writers for the storage layers."""
