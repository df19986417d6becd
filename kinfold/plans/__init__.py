"""Query plan utilities for scaling iterative jobs, skewed keys and global sorts on a cluster."""
