"""DataFrame operators: envelope decoding, state, history, summaries, checks and scans."""
