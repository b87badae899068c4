"""DataFrame -> DataFrame operators over the landed tables."""
