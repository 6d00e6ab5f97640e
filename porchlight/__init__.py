"""Match street addresses to utility premises and track their outage notices with Spark."""

__version__ = "0.1.0"
