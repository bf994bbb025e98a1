"""Batch jobs.

Each subpackage contains DataFrame transformations, a ``jobs`` module that connects them to an input
directory and a store, and an ``sql`` directory with equivalent queries for the exact results.
"""
