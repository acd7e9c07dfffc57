"""Tests for the bindery library."""
