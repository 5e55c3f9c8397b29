"""Text corpus preprocessing for language model training.

Every operator takes a DataFrame of documents with at least ``doc_id`` (long) and ``text``. Unless documented
otherwise, it treats null text as empty, processes each text without truncation, returns one result per input
row even if ids are null or duplicated, and returns an empty result for empty input. Operators that add
columns overwrite input columns of the same name and leave all others unchanged.
"""
