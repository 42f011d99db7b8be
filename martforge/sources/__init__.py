"""Readers and writers for raw collections and warehouse tables."""
