"""Readers for the stored tables the jobs start from."""
