"""The clinic warehouse model bound to the generic operators."""
