"""DataFrame -> DataFrame steps of the rhythm pipeline."""
