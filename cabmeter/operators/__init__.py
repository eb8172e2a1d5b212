"""DataFrame -> DataFrame operators over trips and route summaries."""
