"""Logical plans shared across jobs, so that revenue, ratings and progress are defined consistently."""
