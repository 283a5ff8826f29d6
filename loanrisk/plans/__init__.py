"""Workflows composed from the operators, and the runnable jobs of the project."""
