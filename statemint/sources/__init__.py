"""Typed readers of the service's tables and writers of its documents."""
