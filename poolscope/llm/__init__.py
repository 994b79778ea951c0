"""Operators that prepare text corpora for language-model training.

Each module holds one operator as functions of DataFrames, plus the job that
applies it to the ``documents`` table of a folder.
"""
