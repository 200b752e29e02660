"""Operators for preparing language-model training data, and the jobs that run them.

Each module holds one operator with its own general interface; ``queries``
applies them to a folder of tables.  Nothing outside this package imports it.
"""
