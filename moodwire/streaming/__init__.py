"""Streaming jobs. Each resumes from its checkpoint without losing or double-counting rows."""
