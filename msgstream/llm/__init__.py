"""Preparation of text corpora: archive records, extraction, language, duplicates, benchmark leaks and tokens.

Every operator takes and returns DataFrames and works on whole texts. The jobs
that apply them to a folder of tables are in ``jobs``.
"""
