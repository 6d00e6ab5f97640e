"""Text corpus preparation for language model training: filtering, deduplication, scanning, mixing and tokenization.

Unless documented otherwise, operators take a DataFrame with ``doc_id`` (long) and ``text`` (string), process texts
without truncation and treat null text as empty. The rest of the library does not depend on this package.
"""
