"""Individual mart metrics, each at its own grain, for consumers that do not need a full mart."""
