"""Preparing a text corpus for language-model training: identify, deduplicate, redact, mix and pack.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. They share these rules:

- A null text is treated as empty, and an empty input gives an empty result.
- Other columns are not read unless documented, so their names cannot cause collisions.
- Operators that compare documents pass rows with a null id through, and treat rows that share an id as one document.
- Texts are never truncated. A task needs enough memory for one batch and for its longest text.
"""
