"""Idempotent batch jobs that connect operators to their inputs, outputs and reports."""
