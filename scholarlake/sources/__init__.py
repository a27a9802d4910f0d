"""Readers: stored tables, Atom feeds, CSV dumps and message streams."""
