"""Ingestion jobs for an HR service with an OData API."""
