"""Preparing text corpora for language-model training: cleaning, de-duplication, scoring, mixing and packing.

Every operator takes a DataFrame with ``doc_id`` and ``text`` (some also
``source`` or ``lang``) and ignores all other columns.
"""
