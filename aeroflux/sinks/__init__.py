"""Writers of job outputs and readers that load them back."""
