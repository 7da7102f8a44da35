"""DataFrame-to-DataFrame transformations, independent of where the data is stored.

All are designed for data skew, where one user, value or duplicated row makes up a large share of the data:
rows are pre-aggregated before shuffling, and windows only span a bounded number of rows.
"""
