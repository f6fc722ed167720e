"""Matched P&L: buy/sell matching, trade-level models, marts and downstream reports."""
