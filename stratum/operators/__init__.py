"""DataFrame-to-DataFrame operators of every layer. None of them writes."""
