"""Preparation of text and embedding corpora for language-model training, as Spark jobs.

Each module holds one operation; ``turnstile.llm.jobs`` applies them to the tables of a source folder. Rows without
a text count as an empty text everywhere unless a function says otherwise, and every function reads only the columns
it names, so further columns of any name may be present.
"""
