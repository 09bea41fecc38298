"""Operators that prepare large text collections for training language models.

Each module holds one operator with its own general interface and one ready-made
job of (spark, folder of tables). Nothing else in the library imports this package.
"""
