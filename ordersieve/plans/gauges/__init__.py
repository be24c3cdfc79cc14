"""Plans that analyze counter snapshots and scraped gauges across monitors."""
