"""Models trained on file metadata and the code graph."""
