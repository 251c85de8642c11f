"""Operators that prepare text for training language models.

Each module holds one operator as a plain ``DataFrame -> DataFrame`` function; ``jobs`` applies
them to the tables ``documents``, ``pages``, ``labels`` and ``benchmark`` of a folder.
"""
