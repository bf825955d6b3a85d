"""Writers: JSON-lines stores, lake tables, delimited text, quarantines and
message topics."""
