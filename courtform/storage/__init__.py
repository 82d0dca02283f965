"""Storage layer: output tables, exports, scratch space and incrementally updated tables."""
