"""Match telemetry on Spark: load raw game-service responses into nine tables and report on them."""

__version__ = "0.1.0"
