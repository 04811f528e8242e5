"""Operators for preparing language-model training data: text, pages, vectors and URLs.

Nothing outside this subpackage imports it.
"""
