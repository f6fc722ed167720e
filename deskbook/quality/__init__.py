"""Data quality: declarative checks, quarantine, freshness, and reconciliation of trades against market data."""
