"""Text corpus preprocessing for language model training.

The operators take a DataFrame of documents with an integer `doc_id` and a `text` column. Unless
documented otherwise:

- null text is treated as empty, and `doc_id` may be null or duplicated;
- duplicate rows get identical results, and empty input produces empty output;
- other columns pass through, but an output column overwrites an input column of the same name.
"""
