"""Domain jobs composed from the operators: feed, bank, bibliography, forum, vehicle, log,
telemetry, payment, product and bar data."""
