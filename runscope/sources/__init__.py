"""Loading landed telemetry tables and raw files, and writing event stores."""
