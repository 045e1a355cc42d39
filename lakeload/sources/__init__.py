"""Landing-data readers and the filesystem helper for staging folders."""
