"""Declarative ingestion plans and the entry point that runs them."""
