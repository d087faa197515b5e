"""Reports on the feeds, the post stream and the bots, implemented as DataFrame transformations."""
