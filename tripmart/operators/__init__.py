"""DataFrame -> DataFrame building blocks: cleaning, aggregates, reports, sampling, deliveries, pricing."""
