"""DataFrame -> DataFrame transforms; none collects data to the driver."""
