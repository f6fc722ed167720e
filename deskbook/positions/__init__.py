"""Trader and desk positions: holdings, cost basis, valuation and risk."""
