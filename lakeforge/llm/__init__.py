"""Operators that prepare text for training language models.

Each module holds one operator as a function from DataFrames to DataFrames;
``lakeforge.llm.queries`` applies them to whole tables of a folder.
"""
