"""Corpus preparation for language model training: filtering, near-duplicate detection, tokenization and packing.

Document rows have an integer `doc_id` and a `text` column; vector rows have an integer `vec_id` and an
`embedding` column. Operators select only the columns they need, so extra columns never cause name collisions.
Nothing else in the library depends on this package.
"""
