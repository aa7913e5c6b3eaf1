"""Operators that prepare text corpora for training language models:
deduplication, filtering, decontamination, formatting, tokenizing and
sharding.  Each module holds one operator, which takes and returns
DataFrames, and the job that applies it to a folder of tables."""
