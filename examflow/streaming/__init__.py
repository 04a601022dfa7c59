"""Page-visit stream: decoding, visit log and answer landing, live activity."""
