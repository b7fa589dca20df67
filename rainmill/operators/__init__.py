"""DataFrame -> DataFrame building blocks.  None of them collects rows,
reads the clock or does I/O, so batch and streaming jobs share them."""
