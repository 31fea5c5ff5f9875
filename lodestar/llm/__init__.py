"""Operators that prepare text corpora for training language models.

Each module holds one operator as functions from DataFrame to DataFrame. They
read only the id and text columns they are told to use, so further columns of
the input, whatever their names, never matter. ``queries`` applies every
operator to the standard tables.
"""
