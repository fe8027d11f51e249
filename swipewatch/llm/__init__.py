"""Text corpus preparation for language-model training: extraction, filtering, deduplication and packing.

Each module implements one DataFrame operator; ``queries`` applies them to the tables in a data directory.
Operators that add columns overwrite input columns of the same name and pass all others through.
Nothing else in the library depends on this subpackage.
"""
