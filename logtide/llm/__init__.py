"""Operators for preparing text corpora for language-model training.

Each module holds one operator over DataFrames of documents or web pages;
``jobs`` binds them to a folder of tables.
"""
