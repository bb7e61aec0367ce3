"""DataFrame -> DataFrame operators over the landing log and stored tables."""
