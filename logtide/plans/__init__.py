"""Jobs that wire operators to sources and sinks."""
