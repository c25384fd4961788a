SELECT * EXCLUDE (_ingested_at, refund) FROM kept_returns
