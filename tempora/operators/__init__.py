"""DataFrame operators; see each module for its semantics."""
