"""Text preprocessing for language model training: filtering, deduplication, redaction and tokenization.

Operators take a DataFrame of documents with a `text` column; those that compare documents also require an integer
`doc_id`. They return the same rows with output columns added. An input column with the same name as an output
column is overwritten; all others pass through unchanged.
"""
