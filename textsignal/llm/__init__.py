"""Preparation of text corpora for language-model training.

Duplicate removal, quality and toxicity scoring, language identification,
search for personal data, secrets and benchmark questions, and BPE encoding,
each as a Spark job over a table of documents.  The jobs by name are in
``jobs``; every operator also has a module of its own with a general
interface.
"""
