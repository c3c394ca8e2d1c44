"""Sources: text lines, whole files, compressed text, file listings and message streams."""
