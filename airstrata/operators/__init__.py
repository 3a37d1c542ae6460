"""Generic DataFrame transformations, independent of the air quality domain.

A *points* table has a bigint ``id`` and a fixed-length ``features`` array of finite doubles.
Most operators also take ``keys``: grouping columns, with each group processed independently.
Ids need only be unique within a group, and group sizes may be arbitrarily skewed.
"""
