"""Operators for preparing language-model training corpora: cleaning, de-duplication, mixing, encoding.

Every operator takes a DataFrame of documents with an id and a text column and looks at whole texts.
NULL texts count as empty. Other columns may have any name: each operator picks the columns it needs
before it adds its own.
"""
