"""Table access, keyed-log landing and vendor-response decoding."""
