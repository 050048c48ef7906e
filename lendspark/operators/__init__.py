"""DataFrame -> DataFrame operators of the scoring service."""
