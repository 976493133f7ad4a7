"""Text corpus preparation for language-model training, from raw pages to token files.

Operators take and return DataFrames. See README.md in this directory for an overview.
"""
