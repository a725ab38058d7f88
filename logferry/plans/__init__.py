"""End-to-end routes composed from sources, operators and sinks."""
