"""Message pipeline transformations, as ``DataFrame -> DataFrame`` functions.

Row-level transformations preserve extra columns such as ids, and support both batch and streaming.
"""
