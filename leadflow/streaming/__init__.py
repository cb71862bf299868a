"""Structured Streaming jobs: ad rows as they land, running campaign totals and
the deal change feed kept current, each restartable from its checkpoint."""
