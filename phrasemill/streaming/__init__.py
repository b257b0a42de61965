"""Structured Streaming jobs over raw records that arrive in deliveries.

Each job takes record streams and an output directory, where it stores its tables and checkpoint.
When restarted on the same directory, it resumes from the checkpoint without double counting.
No job uses a watermark: a count is attributed to its year no matter how late it arrives.
"""
