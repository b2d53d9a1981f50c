"""Iterative algorithms over the friendship and follow graphs."""
