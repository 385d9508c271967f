"""Shared storage utilities: file access by name and scratch space for intermediate results."""
