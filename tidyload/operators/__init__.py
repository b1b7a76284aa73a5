"""DataFrame operators of the ingestion flow."""
