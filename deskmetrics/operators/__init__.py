"""DataFrame-to-DataFrame operators: cleaning, filters, metrics, quality, technicians, users."""
