"""DataFrame operators of the lot-accounting engine."""
