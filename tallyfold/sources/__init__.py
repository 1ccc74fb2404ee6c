"""Readers and writers. Readers use explicit schemas, and writers never overwrite existing files."""
