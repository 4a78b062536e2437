"""Reconcile creditors' receivables ledgers with a collection system using Spark."""

__version__ = "0.1.0"
