"""Structured Streaming versions of the jobs: checkpointed, restart-safe, with no
row dropped for lateness (no watermark cuts off late car data)."""
