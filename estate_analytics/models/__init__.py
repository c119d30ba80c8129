"""Jobs that fit a model or iterate to a fixed point."""
