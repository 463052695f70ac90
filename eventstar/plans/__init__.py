"""Models, checks, reports and jobs of the event star schema."""
