"""Operators that turn raw text into training data: filtering, deduplication, mixing and packing.

Nothing else in the library depends on this subpackage. See ``README.md`` in this directory for a guide.
"""
