"""Bindery: PySpark jobs for an online bookstore's data platform.

``functions`` contains column expressions, ``operators`` generic DataFrame transformations,
``sources`` readers and writable tables, ``plans`` the batch jobs and ``streaming`` the
streaming jobs.
"""

__version__ = "0.1.0"
