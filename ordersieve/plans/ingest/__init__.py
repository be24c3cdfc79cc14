"""Plans that read, preview and publish raw messages."""
