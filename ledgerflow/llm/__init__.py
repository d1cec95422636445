"""Operators that prepare text, page and vector tables for training language models.

Each module holds one operator with its own general interface and one thin job bound to a data
folder, ``job(spark, root) -> DataFrame``. Tasks run Python code of this package, so a cluster
needs the package on its executors (``--py-files`` or an installed wheel).
"""
