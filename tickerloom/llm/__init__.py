"""Corpus preparation for language model training: filtering, deduplication, mixing and output.

Documents are rows with ``doc_id`` and ``text`` columns. Throughout the package:

* null text is treated as an empty string, and null is a valid id;
* empty input produces an empty result with the usual schema;
* reporting functions read only their documented columns, while functions that filter or reorder
  documents pass all columns through, so extra input columns never collide with internal ones.
"""
