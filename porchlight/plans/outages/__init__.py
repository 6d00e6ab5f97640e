"""Analysis of outage locations, start times and durations."""
