"""Type coercion and cleaning for raw JSON records from any feed."""
