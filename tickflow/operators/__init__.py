"""DataFrame -> DataFrame operators: positions, ordered scans, ranks, bars and the analytics built on them."""
