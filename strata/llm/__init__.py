"""Preparation of text corpora for language-model training.

Every module holds one operator: a function from DataFrames to a DataFrame. ``queries``
applies each of them to the tables of one source folder. Nothing outside this subpackage
imports it.
"""
