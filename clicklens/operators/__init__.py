"""DataFrame -> DataFrame operators. They take column names and parameters,
never paths, and leave physical planning to Catalyst and AQE."""
