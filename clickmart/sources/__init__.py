"""I/O for input directories, the source bucket and its archives, and warehouse tables."""
