"""Relational ETL and analytics on Apache Spark.

``functions`` contains column expressions, ``operators`` reusable DataFrame transformations,
``sources`` readers and writers, ``plans`` the batch jobs for each subject area, and ``streaming``
their incremental counterparts.
"""

__version__ = "0.2.0"
