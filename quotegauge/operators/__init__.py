"""DataFrame-to-DataFrame transformations. These do not write any output."""
