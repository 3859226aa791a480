"""Operators that prepare text, pages and vectors for training language models.

Each module holds one operator with a general interface (DataFrame in,
DataFrame out); ``queries`` applies them to whole tables, and
``corpus_pipeline`` at the top of the repository chains five of them.
"""
