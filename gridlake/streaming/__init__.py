"""Structured Streaming jobs that update tables as data arrives.

A backfill can revise any past hour, so none of these jobs uses a watermark. Each produces the
same tables regardless of how its input is batched, and resumes from its checkpoint on restart.
"""
