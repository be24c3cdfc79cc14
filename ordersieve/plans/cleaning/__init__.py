"""Plans that produce clean orders and reconcile dropped records."""
