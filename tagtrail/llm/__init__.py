"""Operators that prepare a document corpus for training language models.

Every module holds one operator: functions from DataFrames to DataFrames with
their own parameters, and at its end the job that applies the operator to the
``documents`` table of a data folder.  Nothing outside this package imports it.

The operators share a few rules:

* a word is a maximal run of characters other than space and ``\\x09-\\x0D``;
* a null text counts as an empty one;
* only the columns an operator names are read, so extra columns of any name pass by;
* nothing that grows with the corpus is collected or broadcast.  Tables that a later step reads
  twice are written below ``spark.checkpoint.dir``, where every executor can read them again.
"""
