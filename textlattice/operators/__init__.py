"""DataFrame operators: tokenizing, counting, joining, ranking, sketches and graphs."""
