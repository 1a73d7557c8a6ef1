"""Table registry, declared model, typed loads, CSV extracts and safe sinks."""
