"""DataFrame-to-DataFrame operators over the trip layers and the run ledger."""
