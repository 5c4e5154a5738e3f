"""Product analytics: exported events and user profiles."""
