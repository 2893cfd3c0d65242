"""Readers and writers for the raw, Silver and Gold layers."""
