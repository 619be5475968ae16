"""Operators that prepare a text corpus for training a language model.

All operators follow three conventions. Words are delimited by ASCII whitespace. Column names are
passed as parameters, and an output column overwrites an input column of the same name; other
columns never affect the result. Ids need not be unique or non-null: rows with the same id and text
are duplicates of one document and get the same result.

Nothing else in the library imports this package.
"""
