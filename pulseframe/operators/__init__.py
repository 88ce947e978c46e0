"""DataFrame-to-DataFrame operators over samples, rates, messages and records."""
