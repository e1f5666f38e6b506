"""Data-quality checks and profiles that run as distributed aggregates.

A check returns a DataFrame of violations or counts rather than failing on its
own; the load helpers turn a failing check into a refused load.  Checks that
look at many columns fuse them into one aggregate so the table is read once.
"""
