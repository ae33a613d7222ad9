"""Text preprocessing for LLM training: filtering, deduplication, mixing and export.

A *document* is a row with an integer ``doc_id`` and a ``text`` column. Document operators preserve
all input rows and add their results as columns. An existing column with the same name as an output
column is overwritten; all others pass through. Empty input produces empty output.
"""
