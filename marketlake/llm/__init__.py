"""Text-corpus operators: language, quality, duplicates, leaks, mixing, tokens, personal data,
language-model scores and chat formatting.

Each module holds one operator as ``DataFrame -> DataFrame`` functions plus one job function of
``(spark, tables_dir)`` that applies it to a whole table.  Nothing outside this subpackage
imports it.
"""
