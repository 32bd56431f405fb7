"""Preparing text corpora for training language models, as Spark jobs over whole tables.

Each module is one operation and needs only the tables it is given; nothing else in the
library imports this package.
"""
