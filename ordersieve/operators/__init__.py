"""DataFrame transformations.

Those without joins or window functions support both batch and streaming DataFrames.
"""
