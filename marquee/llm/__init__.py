"""Operators for preparing language-model training text on Spark.

Each module holds one operator; ``jobs`` applies them to a folder of tables.
"""
