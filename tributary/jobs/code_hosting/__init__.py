"""Issues, commits and reviews of hosted code repositories."""
