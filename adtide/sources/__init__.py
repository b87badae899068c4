"""Readers of landed tables, registries and entity listings."""
