"""DataFrame transformations on packets, sessions, hosts and findings."""
