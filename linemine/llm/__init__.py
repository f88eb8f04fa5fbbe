"""Prepare a text corpus for training language models: filter, deduplicate, score, pack and shard.

Operators read only their documented columns, so extra columns may have any name. Nothing else in
the library depends on this subpackage.
"""
