"""Tables maintained by Structured Streaming that handle late, duplicate and out-of-order captures."""
