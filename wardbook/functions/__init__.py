"""Column expressions: string predicates, dates and times, ratios, and hospital coding rules."""
