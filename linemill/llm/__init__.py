"""Preparation of text corpora for training language models.

Each module holds one operator over ``documents`` (or ``conversations``) tables;
``queries`` applies them to a folder of tables.
"""
