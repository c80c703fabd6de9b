"""Operators that prepare text, web pages and vectors for training language
models: duplicate removal, language identification, source mixing, packing,
web archives and vector search.  Nothing else in the library imports them."""
