"""Text preprocessing for LLM training: filtering, deduplication, formatting and encoding.

Documents are rows with ``doc_id`` and ``text`` columns. Unless an operator documents otherwise:

- null text is treated as an empty string, and null ids sort last;
- every input row produces a result, so duplicate rows produce duplicate results;
- empty input produces an empty result with the usual schema;
- texts are never truncated, regardless of length;
- operators that add columns preserve the input columns, overwriting any with the same name.
"""
