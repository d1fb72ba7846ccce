"""Preparation of text corpora for training language models.

Each module holds one operator over tables of documents or pages: near
duplicates, benchmark leaks, repeated passages, tokenisation, quality rules,
repeated lines, web archives, licence scans, main-text extraction,
language-model scores, clusters of embeddings, token counts and the repair of
conversations.
"""
