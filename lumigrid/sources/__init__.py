"""Data I/O: declared schemas, run directories, versioned outputs and products."""
