"""Raw exchange messages: routing, validation, typed tables and feed health checks."""
