"""Text preprocessing for language models: filtering, deduplication, scanning, formatting and tokenization.

A documents DataFrame has the columns `doc_id` and `text`. Unless an operator documents otherwise:

- Null text is treated as an empty string, and a null `doc_id` is passed through like any other value.
- Text is never truncated, regardless of length.
- Each input row produces one output row, so duplicate rows produce duplicate results.
- Empty input produces an empty result with the usual schema.
- Extra columns do not affect the result. If they are passed through, an output column overwrites any input
  column of the same name.

Nothing else in the library depends on this package.
"""
