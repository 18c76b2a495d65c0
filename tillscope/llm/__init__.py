"""Training data preparation for language models: filtering, deduplication, search, packing and token files.

The package builds on Tillscope's storage helpers, and nothing else in Tillscope depends on it.
"""
