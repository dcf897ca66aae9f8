"""Whole jobs: builds, merges and the per-query entry points over a source folder."""
