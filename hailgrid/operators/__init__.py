"""DataFrame transformations that implement the logic of every job, independent of input and output paths."""
