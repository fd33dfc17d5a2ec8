"""Structured Streaming jobs that incrementally update output tables as orders arrive.

The jobs set no watermark, because orders can arrive a year late and must still be counted. Output
is versioned by batch ID, so replaying a micro-batch after a restart is idempotent.
"""
