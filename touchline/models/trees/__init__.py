"""Shallow regression trees for ``boosting``, fitted by least squares on binned features."""
