"""Trading P&L, execution quality and trade-note analytics as Spark jobs."""

__version__ = "0.1.0"
