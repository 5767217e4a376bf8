"""Operations on text corpora for language-model training.

Each module holds one operation on a table of documents; ``queries`` applies
them to the documents of a data folder.
"""
