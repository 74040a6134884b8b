"""Structured Streaming jobs that process input files incrementally.

Each call processes the files added since the last run with the same output directory, then returns
the stored result. With ``interval``, such as ``"1 minute"``, it keeps running instead. Late data is
always accepted, so there are no watermarks, and state is kept off-heap in RocksDB.
"""
