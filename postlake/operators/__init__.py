"""DataFrame operators over archive records, documents and edges."""
