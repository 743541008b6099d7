"""Where data comes from and goes to: project tables, HTTP, landing store."""
