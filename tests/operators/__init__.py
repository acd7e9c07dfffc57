"""Tests for the generic DataFrame transformations."""
