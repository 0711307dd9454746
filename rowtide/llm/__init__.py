"""Operators that turn raw documents into training data for language models.

Each module holds one operator; ``rowtide.llm.queries`` applies them to a
folder of stored tables.
"""
