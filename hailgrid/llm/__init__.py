"""Text corpus preprocessing for language model training. Nothing else in the library imports this package.

A *documents* table has an integer ``doc_id`` column and a ``text`` column. Operators named ``with_*`` preserve all
input rows and columns and add their own columns, replacing any with the same name. Other operators return only their
documented columns. Empty input yields an empty result with the usual schema.

Each text is processed in full, so task memory scales with the longest document.
"""
