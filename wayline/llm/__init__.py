"""Operators for preparing training text: language, tokens, duplicates, quality, fixity and placement.

Each module holds one operator with its own general interface over any table
with a text column; ``queries`` applies them to the tables of a corpus folder.
Nothing else in ``wayline`` imports this package.
"""
