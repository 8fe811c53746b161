"""DataFrame-to-DataFrame operators; none reads or writes storage."""
