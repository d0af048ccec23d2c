"""DataFrame -> DataFrame steps of the corpus jobs."""
