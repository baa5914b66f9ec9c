"""DataFrame-to-DataFrame operators: validation, endpoints, demand, cells, keys."""
