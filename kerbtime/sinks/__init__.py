"""Idempotent writers for storing results on the cluster's shared file system."""
