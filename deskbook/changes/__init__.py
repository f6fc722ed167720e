"""Change data capture: merge amended trades and revised bars, and refresh downstream tables."""
