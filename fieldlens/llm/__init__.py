"""Operators that prepare text corpora for training language models.

``jobs`` holds the ready-made jobs over a folder of tables; the other modules
hold the operators.  Nothing else in the library imports this subpackage.
"""
