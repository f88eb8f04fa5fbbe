"""Readers for directory trees, stored tables, editions, ALTO files and image headers."""
