"""Tests for the data that batch jobs write, and for results that cannot be expressed in SQL."""
