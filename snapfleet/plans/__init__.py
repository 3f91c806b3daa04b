"""Query plan helpers that tolerate data skew by server, table or file content."""
