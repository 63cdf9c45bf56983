"""Operators for preparing language-model training text.

Each module holds one operator; ``queries`` applies them to whole tables.
Nothing outside this package imports it.
"""
