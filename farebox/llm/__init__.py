"""Operators that prepare text corpora for language-model training.

Each module holds one operator as DataFrame-to-DataFrame functions with a general interface;
``queries`` applies them to the ``documents`` and ``pages`` tables of a folder.
"""
