"""DataFrame -> DataFrame operators of the spam experiment."""
