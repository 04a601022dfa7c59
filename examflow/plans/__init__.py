"""Report, audit, load and publish jobs over the platform's tables."""
