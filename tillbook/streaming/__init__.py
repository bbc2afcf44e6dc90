"""Structured Streaming jobs that incrementally update tables as files arrive.

No job uses a watermark: duplicates, corrections and refunds are handled however late they arrive.
Results are independent of read order and micro-batch boundaries.
"""
