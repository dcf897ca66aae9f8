"""Preparation of text for training language models, as Spark jobs.

Documents have ``doc_id`` and ``text``; every other column is carried or ignored as
each operator says. Operators take DataFrames and work on whole texts.
"""
