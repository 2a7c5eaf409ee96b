"""Readers and writers for landed archives, the manifest, the store and published tables."""
