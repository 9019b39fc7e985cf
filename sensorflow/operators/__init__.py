"""DataFrame operators over the canonical readings frame."""
