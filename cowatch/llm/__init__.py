"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with ``doc_id`` and ``text``; vectors are rows with ``vec_id`` and
``embedding``. Unless documented otherwise:

- Null text is treated as empty, and invalid UTF-8 bytes as replacement characters.
- Texts are processed in full, without truncation.
- Ids may be duplicated or missing. Duplicate rows get no special treatment.
- Empty input produces an empty DataFrame with the usual schema.
- Functions named ``with_...`` preserve all input columns, overwriting any that share a name with
  an output column. Other functions return only their documented columns and ignore the rest.
"""
