"""Generic DataFrame transformations, independent of the bookstore domain.

All of them stay distributed under data skew, where one key accounts for a large share of the rows.
"""
