"""Match addresses to the premises returned by their searches, and report on the results."""
