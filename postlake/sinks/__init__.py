"""Writing, versioning and upserting tables."""
