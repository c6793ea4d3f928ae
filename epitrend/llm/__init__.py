"""Preparing text, conversation and vector tables for training language models.

Every operator takes DataFrames and returns DataFrames; file paths (tokenizer
vocabularies, cache tables) are arguments. :mod:`epitrend.llm.jobs` applies the
operators to a folder of tables.
"""
