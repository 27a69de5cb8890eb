"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator; ``jobs`` applies them to the corpus tables and
``corpus_pipeline.py`` at the top of the repository chains five of them.
Nothing else in the library imports this subpackage.
"""
