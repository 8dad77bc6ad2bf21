"""DataFrame-to-DataFrame transformations.

Every operator assumes skewed data: a single user, book or duplicated row may account for a third
of its input.
"""
