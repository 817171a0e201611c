"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

Documents are rows with an integer `doc_id` and a `text` column. Unless an operator documents otherwise, null text is
treated as an empty string, other columns are ignored or passed through, output columns overwrite input columns of the
same name, and empty input produces an empty result with the usual schema.
"""
