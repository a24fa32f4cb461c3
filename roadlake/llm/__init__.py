"""Preparing text corpora for language-model training.

Each module holds one operator as DataFrame-to-DataFrame functions;
``roadlake.llm.jobs`` runs them over the corpus tables.
"""
