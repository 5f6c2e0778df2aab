"""Schemas, readers, writers and resumable stages."""
