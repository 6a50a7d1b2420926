"""Text corpus preparation for language-model training: cleaning, deduplication, search, packing.

Document operators take a DataFrame with a ``text`` column, plus ``doc_id`` if they compare
documents. Unless documented otherwise, each operator:

- returns one row per input row, including duplicates, and no rows for empty input;
- passes other columns through unchanged, but overwrites any that share an output column's name;
- treats null text as empty, and processes text of any length without truncation.
"""
