"""Readers for logs and text exports, and writers for results."""
