"""Text corpus preparation for LLM training: filtering, deduplication, archives and mixing.

Nothing else in the library imports this package. Unless an operator documents otherwise:

- A corpus has the columns `doc_id` and `text`. Null text is treated as empty, and text is never
  truncated.
- Each input row produces one output row, so an empty input produces an empty result.
- Rows with the same id and text are treated as one document and all get the same result. Rows
  that share only an id are distinct documents. Null ids sort last.
- Other columns never affect the result. When they are passed through, the operator's output
  columns overwrite any with the same name.
"""
