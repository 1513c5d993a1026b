"""Transformations of flat and nested numeric arrays without exploding them."""
