"""Incrementally apply the change feed of new and corrected sales records to stored tables, without a full reload."""
