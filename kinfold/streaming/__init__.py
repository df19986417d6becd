"""Structured Streaming jobs that incrementally maintain graph tables.

Late changes are always applied, so state can never be expired by a watermark. State is therefore kept
in Parquet tables on shared storage rather than in the state store, and each micro-batch runs as an
ordinary batch job, with adaptive query execution handling skew from hub vertices.

Each job stores its tables and its stream checkpoint under one `state_path`, and resumes from there
after a restart. Counter updates are idempotent by batch id and are committed before the state they derive
from, so a retry neither loses nor double-counts rows, regardless of where the batch failed.
"""
