"""Exceptions that fail a job before it publishes invalid data."""


class SourceError(ValueError):
    """Raised when an input is missing, is incomplete or lacks a required column."""


class DuplicateKeyError(ValueError):
    """Raised when a dataset that requires unique keys contains a duplicate."""
