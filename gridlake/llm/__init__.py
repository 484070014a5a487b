"""Operators that prepare text for training language models.

Each module holds one operator with a general interface, and a job taking
``(spark, root)`` that applies it to the tables in a folder.
"""
