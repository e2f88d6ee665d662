"""Column-level helpers: type mapping, path decoding, JSON parsing, fingerprints."""
