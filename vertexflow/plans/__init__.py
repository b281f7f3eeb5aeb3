"""Whole jobs: loads, copies and reports that run from a source folder to a sink."""
