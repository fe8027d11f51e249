"""Readers and writers for input tables, landed CSV batches and the tables that jobs persist."""
