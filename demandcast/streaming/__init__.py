"""Structured Streaming jobs.

Sales can arrive months late and must still update their week, so no watermark can safely finalize a
week. The jobs therefore persist state in tables instead of Spark's state store. Spark replays an
incomplete micro-batch from its checkpoint with the same batch ID, and the tables commit each ID once.
"""
