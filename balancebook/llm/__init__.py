"""Preparation of training text and vectors: search, filtering, near-copies, mixing, packing and storage.

Each module holds one operator that takes DataFrames and returns DataFrames;
``jobs`` applies them to the tables of one folder. Nothing outside this package
imports it.
"""
