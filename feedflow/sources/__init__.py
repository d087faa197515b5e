"""Source readers and parsers that convert raw input into typed rows."""
