"""Entity resolution: identify customer accounts that belong to the same buyer."""
