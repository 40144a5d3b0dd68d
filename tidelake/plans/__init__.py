"""Transforms, jobs and reports assembled from the operators."""
