"""Cluster near-duplicate documents using circulant MinHash LSH and exact Jaccard verification."""
