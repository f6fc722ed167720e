"""Extract sentiment, signal and trade driver type from traders' notes."""
