"""Landing-file sources: listing and line-numbered CSV/JSON readers."""
