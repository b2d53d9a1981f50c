"""Readers and writers for exports, SQL dumps, output tables and scratch space."""
