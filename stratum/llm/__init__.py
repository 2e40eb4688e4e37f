"""Operators that prepare text, vectors and web pages for language-model training.

Words are runs of characters other than ASCII white space. Every operator works
on whole texts and all rows, and treats a NULL text as an empty one.
"""
