"""Preparing text corpora for training language models.

Each module holds one operator over a table of documents (or vectors); ``jobs``
applies them to the tables of a folder.
"""
