"""Log semantics: row classification and matching of assignments, rewards and contexts."""
