"""Plans that audit and count event, order and customer ids."""
