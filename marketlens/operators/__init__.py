"""DataFrame -> DataFrame building blocks: market rules, raw products, warehouse layers, reports,
landing-zone pages, archive history, matching and graph components."""
