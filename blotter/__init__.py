"""Blotter: a Spark warehouse and reporting library for police crime reports."""

__version__ = "0.1.0"
