"""Text corpus preprocessing for language model training.

Every operator takes a DataFrame with ``doc_id`` (long) and ``text`` and returns the same rows with
result columns added. Unless an operator documents otherwise:

- Null text is treated as empty, and stays null in operators that rewrite text.
- A null ``doc_id`` sorts first. Rows with the same id but different text are distinct documents,
  ordered by a hash of the text. Rows with the same id and text are treated as one document and
  all receive the same result.
- Other columns pass through, but any with the same name as a result column are overwritten.
- Empty input produces empty output. Texts are processed in full, regardless of length.
"""
