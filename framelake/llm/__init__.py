"""Text preprocessing for LLM training: extraction, filtering, deduplication and tokenization.

The rest of framelake does not depend on this package.

Operators expect documents with ``doc_id`` and ``text`` columns. Unless documented otherwise, they
all handle edge cases the same way:

- Null text is treated as an empty string, and invalid UTF-8 bytes are read as U+FFFD.
- Text of any length is processed without truncation.
- Each input row produces one output row, even if its id is null or duplicated. Empty input produces
  empty output.
- Other columns pass through, except that a result column replaces one of the same name.
"""
