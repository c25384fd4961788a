"""Sales analytics beyond the KPI tables, computed from cleaned records and current master data."""
