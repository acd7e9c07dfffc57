"""Flat-file order exports: cleaning, reporting and machine learning."""
