"""DataFrame operators: keys and rule checks on the feed, and series analytics."""
