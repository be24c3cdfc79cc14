"""Plans that track payment outcomes."""
