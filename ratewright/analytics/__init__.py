"""Reports on series, vendors, quotes, markets and competitors."""
