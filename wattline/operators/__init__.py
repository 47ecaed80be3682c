"""Row-level operators: line handling, payload decoding, parsing, quality and audit checks."""
