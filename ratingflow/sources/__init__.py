"""Readers, writers and the persisted tables shared between jobs."""
