"""Tables in and out: input tables and output folders, versioned tables, warehouse sinks,
JSON Lines, raw response files and the page fetcher."""
