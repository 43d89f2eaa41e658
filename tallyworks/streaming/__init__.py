"""Structured Streaming jobs.

Each job reads one input table as a file stream, processes all available data, and returns its stored result.
When rerun with the same output directory, it resumes from its checkpoint. No job sets a watermark: rows may
arrive arbitrarily late, and the stored result always equals the batch result over all rows seen so far.
"""
