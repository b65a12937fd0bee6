"""Operators that prepare text, web pages and embeddings for training language models.

Each operator is a DataFrame transformation. `offblock.llm.queries` applies them to a data directory.
Nothing else in the library depends on this package.
"""
