"""Readers and writers for stored tables, landed JSON, CSV exports and scratch space."""
