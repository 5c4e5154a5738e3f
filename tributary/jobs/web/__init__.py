"""Web analytics: reports fetched from a service, and reports computed from visitor events."""
