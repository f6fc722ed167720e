"""Execution quality: trade prices compared with same-day market prices."""
