"""DataFrame -> DataFrame operators, one module per telemetry domain."""
