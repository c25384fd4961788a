"""Batch jobs that load landing files into bronze, silver and gold tables, with an audit trail."""
