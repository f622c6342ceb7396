"""Operators for preparing language-model training data on Spark.

Each module holds one operator with its own interface; ``queries`` applies
them to the tables of a data folder.
"""
