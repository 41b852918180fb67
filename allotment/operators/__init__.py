"""DataFrame-to-DataFrame operators of the planning and allocation jobs."""
