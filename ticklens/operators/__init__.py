"""DataFrame -> DataFrame building blocks of the tick queries."""
