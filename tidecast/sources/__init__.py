"""Readers and writers for the landed tables: quotes, requests and the registry."""
