"""Message sinks for topics and the chat service."""
