"""Text corpus preprocessing for language model training, from web pages to token files.

Documents are rows with an integer `doc_id` and a `text` column. Operators that add columns
overwrite input columns of the same name and pass all others through; other operators ignore unused
columns. Empty input always yields empty output. Nothing else in the library depends on this
package.
"""
