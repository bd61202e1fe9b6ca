"""Operators that turn crawled pages and documents into training data.

Each module holds one operator as plain functions on DataFrames;
``queries`` applies them to whole tables with production parameters.
"""
