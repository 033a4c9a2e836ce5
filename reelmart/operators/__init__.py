"""Generic DataFrame transformations for warehousing, independent of the rental domain."""
