"""Readers and writers for order exports, CSV interchange files and warehouse tables."""
