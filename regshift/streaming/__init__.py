"""Structured Streaming versions of the allow-list jobs.

Both queries keep their aggregates in Spark's state store under a
checkpoint folder and emit only the keys a micro-batch changed (update
mode). Each batch's changes are written under their batch id, in a fresh
attempt folder; nothing is overwritten or deleted. A batch replayed after a
restart recomputes the same rows from the same offsets and state, so a
second attempt only repeats them and no line is counted twice. The current
result is the latest row of each key across the written batches.
"""
