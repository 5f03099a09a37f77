"""DataFrame-to-DataFrame building blocks: parse, cleanse, look up, aggregate."""
