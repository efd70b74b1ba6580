"""Writers for CSV and text exports, named tables and incrementally updated tables."""
