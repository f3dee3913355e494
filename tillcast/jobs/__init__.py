"""Idempotent batch jobs. Each validates its inputs and writes tables to an output directory."""
