"""Operators that prepare text and embeddings for training language models.

Each module holds one operator over a DataFrame of documents, vectors or URLs;
:mod:`gridiron.llm.jobs` applies them to whole tables of a folder.
"""
