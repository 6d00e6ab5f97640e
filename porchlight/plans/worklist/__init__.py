"""The per-address job, which assigns one status to each address."""
