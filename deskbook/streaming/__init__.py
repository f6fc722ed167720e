"""Tables maintained incrementally with Structured Streaming.

Late data must never be dropped, so watermarks cannot be used to bound a state store. Jobs instead persist their state
in tables, and each micro-batch reads only the partitions it needs. Every write records its batch ID, so replaying a
batch after a restart is idempotent.
"""
