"""Operators that prepare documents for training language models.

Each module holds one operator over DataFrames; ``queries`` applies them to
the ``documents``, ``pages``, ``labels`` and ``benchmark`` tables.
"""
