"""Text preprocessing for language model training: filtering, deduplication, mixing and packing.

Operators read only their documented columns, usually an integer `doc_id` and a `text`, and ignore
all others regardless of name. Operators that filter or rewrite documents preserve all input
columns. Texts are never truncated on read, and an empty input produces an empty result.
"""
