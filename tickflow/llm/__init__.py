"""Corpus preparation for language-model training: filtering, de-duplication, mixing, packing, search.

Every operator takes and returns Spark DataFrames. ``queries`` applies each of
them to a folder of tables with production parameters.
"""
