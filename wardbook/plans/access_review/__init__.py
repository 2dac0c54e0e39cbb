"""Progress reporting for the user access review."""
