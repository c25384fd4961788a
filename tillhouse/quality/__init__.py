"""Detect data quality issues and measure their impact: profiling, integrity checks and audit log checks."""
