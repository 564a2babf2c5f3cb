"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface over DataFrames;
:mod:`clinicflow.llm.queries` applies them to the tables of a corpus folder.
Nothing outside this subpackage imports it.
"""
