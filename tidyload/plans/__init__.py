"""Marketplace pipelines, loads and reports composed from the operators."""
