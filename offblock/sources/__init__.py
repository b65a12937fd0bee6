"""Readers and writers for tables, CSV deliveries, results ledgers and saved models."""
