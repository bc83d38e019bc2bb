"""Operators that prepare text corpora for training language models.

Every operator is a function from DataFrame to DataFrame; ``jobs`` has the
same operators as functions of ``(spark, base_dir)`` over stored tables.
Nothing outside this subpackage imports it.
"""
