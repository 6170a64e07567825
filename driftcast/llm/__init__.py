"""Operators for preparing language-model training data, and the jobs that apply them.

Each module holds one operator with a general interface; ``queries`` applies every operator to a
folder of tables. Nothing outside this package imports it.
"""
