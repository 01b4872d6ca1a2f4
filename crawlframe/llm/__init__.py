"""Preprocessing of crawled text for language model training.

A document table has an integer `doc_id` column and a `text` column. Operators that return documents pass all other
columns through, and added columns overwrite existing columns of the same name. Empty input produces empty output.
Invalid UTF-8 never fails a job: operators that need characters decode invalid bytes as U+FFFD.
"""
