"""Definitions and per-environment builds of the eleven warehouse models."""
