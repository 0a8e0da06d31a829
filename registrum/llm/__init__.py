"""Prepare web pages and documents as training data for language models.

Each module defines one DataFrame operator; ``jobs`` applies them to the tables in a data
directory, and ``support`` contains shared utilities.

All operators follow the same conventions. Documents have an integer ``doc_id`` and a ``text``;
pages have a ``page_id``, a ``url`` and ``html``. Null text is treated as empty. Other columns pass
through unless an output column of the same name overwrites them. Empty input produces an empty
result with the usual schema.
"""
