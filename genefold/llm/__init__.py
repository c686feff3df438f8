"""Operators for preparing text, vectors and web pages as language-model training data.

Each module holds one operator.  Its function takes a DataFrame and returns a
DataFrame; a thin query function of ``(spark, folder)`` beside it applies the
operator to a whole landed table.
"""
