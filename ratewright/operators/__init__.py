"""Generic DataFrame operators, independent of hotels, feeds and storage layout."""
