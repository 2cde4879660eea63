"""Batch jobs. Each reads its input tables, validates their columns, composes operators and writes output tables."""
