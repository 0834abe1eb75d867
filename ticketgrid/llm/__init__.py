"""Text preprocessing for LLM training: filtering, deduplication, redaction and tokenization.

Per-document operators are column-to-column functions, so they preserve a DataFrame's other columns
and duplicate rows. The remaining operators take a DataFrame with ``doc_id`` and ``text`` and read
only those columns. The rest of the library doesn't depend on this package.
"""
