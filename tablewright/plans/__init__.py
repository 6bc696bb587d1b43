"""Batch jobs, organized as one package per subject area.

Within a package, ``schema`` defines the stored tables, ``jobs`` writes to them, and the other modules
contain DataFrame transformations. ``queries`` and ``inspection`` expose these as
``(spark, data_dir)`` entry points over a directory of input tables. ``sql`` provides reference
queries in DuckDB SQL that the tests compare results against.
"""
