"""Batch jobs, with one package per domain.

In each package, the modules define parameterised DataFrame transformations, ``queries`` provides
``(spark, data_dir)`` entry points for them, and ``sql/`` holds the equivalent reference SQL used
by the tests.
"""
