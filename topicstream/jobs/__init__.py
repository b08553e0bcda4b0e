"""Pipeline jobs: raw files to the store, archives to a channel, and streams to the page."""
