"""Writers that commit their output atomically."""
