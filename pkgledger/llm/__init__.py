"""Preparation of training text: cleaning, filtering, de-duplication, formatting and packing of documents.

Each module holds one operator over ordinary DataFrames; ``jobs`` applies them
to the tables of a data folder.
"""
